"""Notice templates for licence detection. Braces mark the key phrases that a match must contain."""

import re
from dataclasses import dataclass

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice and the label assigned to its matches."""

    label: str
    notice: str

    def words(self) -> list[tuple[str, bool]]:
        """Return the notice's words in order, each with a flag for being in a key phrase."""
        parts = enumerate(re.split("[{}]", self.notice.encode().lower().decode()))
        return [
            (word, i % 2 == 1)
            for i, part in parts
            for word in re.findall(WORD_PATTERN, part)
        ]


# Templates that match three licence families by name only.
NAME_TEMPLATES = (
    LicenceTemplate("apache", "{Apache License}"),
    LicenceTemplate("gpl", "{General Public License}"),
    LicenceTemplate("mit", "{MIT License}"),
)

# The opening words of standard licence notices, and short identifiers.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU {Affero General Public License} as published by the Free"
        " Software Foundation",
    ),
    LicenceTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file"
        " except in compliance with the License",
    ),
    LicenceTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenceTemplate("cc-by", "licensed under {CC BY 4.0}"),
    LicenceTemplate(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    LicenceTemplate("cc-by-nc", "licensed under {CC BY-NC} 4.0"),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} License",
    ),
    LicenceTemplate("cc-by-sa", "licensed under {CC BY-SA} 4.0"),
    LicenceTemplate(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike} License"
    ),
    LicenceTemplate("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    LicenceTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License, version 2}"
    ),
    LicenceTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License, version 3}"
    ),
    LicenceTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU {Lesser General Public License} as published by the Free"
        " Software Foundation",
    ),
    LicenceTemplate(
        "mit",
        "{Permission is hereby granted, free of charge, to any person obtaining} a copy of this"
        " software and associated documentation files",
    ),
    LicenceTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    LicenceTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
