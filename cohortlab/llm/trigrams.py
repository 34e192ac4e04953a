"""A trigram inverted index, and translation of regular expressions into Boolean queries over it.

Every text that matches the expression satisfies the query (after Cox, "Regular Expression Matching
with a Trigram Index", 2012). The index and queries are case-insensitive and use only ASCII trigrams.
"""

import operator
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 64
_MAX_BRANCHES = 4


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *[{p} if isinstance(p, str) else p.trigrams() for p in self.parts]
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that tests whether a document's trigram array satisfies the query."""
        conditions = [
            (
                F.array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds(doc_trigrams)
            )
            for part in self.parts
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build the query that every match must satisfy, or `MATCH_ALL` if no trigram is required."""
    return _all_of([_to_query(_analyse_sequence(syntax.parse(pattern)))])


def build_postings(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of (`trigram`, `doc_id`) rows from (`doc_id`, `text`) rows.

    If `vocabulary` is given, only those trigrams get posting lists, which is sufficient when the
    queries are known in advance.
    """
    pattern = (
        r"[\x00-\x7F]{3}"
        if vocabulary is None
        else _build_words_regex(sorted(vocabulary))
    )
    matches = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({pattern}))"), 1)
    )
    trigrams = F.array_distinct(F.transform(matches, lambda trigram: F.lower(trigram)))
    # With a plain explode, Catalyst would re-evaluate the expression to check for an empty array.
    postings_df = docs.select(F.explode_outer(trigrams).alias("trigram"), "doc_id")
    return postings_df.filter("trigram IS NOT NULL")


def _build_words_regex(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words that fails fast at most positions."""
    prefilter = "".join(map(_character_class, zip(*words, strict=True)))
    return f"(?={prefilter}){_build_trie_regex(words)}" if words else "(?!)"


def _build_trie_regex(words: list[str]) -> str:
    if not any(words):
        return ""
    by_prefix = groupby(words, key=operator.itemgetter(0))
    return _build_alternation(
        [
            (prefix, _build_trie_regex([word[1:] for word in group]))
            for prefix, group in by_prefix
        ]
    )


def _build_alternation(branches: list[tuple[str, str]]) -> str:
    """Build a regex alternation, grouping long branch lists behind first-character lookaheads.

    Java tries alternatives sequentially, so the lookaheads let it skip whole groups.
    """
    if len(branches) <= _MAX_BRANCHES:
        alternatives = [
            _character_class(prefix) + suffix for prefix, suffix in branches
        ]
    else:
        groups = [branches[offset::_MAX_BRANCHES] for offset in range(_MAX_BRANCHES)]
        alternatives = [
            f"(?={_character_class(dict(group))}){_build_alternation(group)}"
            for group in groups
        ]
    return f"(?:{'|'.join(alternatives)})"


def _character_class(characters: Iterable[str]) -> str:
    return "[" + "".join(f"\\x{ord(x):02x}" for x in sorted(set(characters))) + "]"


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: list[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(parts))


def _to_query(match_info: set[str] | Query) -> Query:
    if isinstance(match_info, Query):
        return match_info
    minimal_strings = [
        text
        for text in sorted(match_info)
        if not any(other in text for other in match_info - {text})
    ]
    return _any_of(
        [
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in minimal_strings
        ]
    )


def _analyse_sequence(sequence: Iterable[tuple]) -> set[str] | Query:
    """Return all strings a sequence of regex nodes can match, or a query if there are too many."""
    strings, clauses = {""}, []
    for match_info in map(_analyse_node, sequence):
        if isinstance(match_info, Query):
            clauses += [_to_query(strings), match_info]
            strings = {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            clauses.append(_to_query(strings))
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of([*clauses, _to_query(strings)]) if clauses else strings


def _analyse_node(node: tuple) -> set[str] | Query:
    match node:
        case (syntax.LITERAL, _):
            return _analyse_character_class([node])
        case (syntax.IN, members):
            return _analyse_character_class(members)
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
        case (syntax.SUBPATTERN, (*_, subpattern)):
            return _analyse_sequence(subpattern)
        case (syntax.BRANCH, (_, branches)):
            alternatives = [_analyse_sequence(branch) for branch in branches]
            if all(isinstance(alternative, set) for alternative in alternatives):
                return set().union(*alternatives)
            return _any_of([_to_query(alternative) for alternative in alternatives])
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (low, high, subpattern),
        ):
            match_info = _analyse_sequence(subpattern)
            if (low, high) == (0, 1) and isinstance(match_info, set):
                return match_info | {""}
            return _to_query(match_info) if low else MATCH_ALL
    return MATCH_ALL


def _analyse_character_class(members: list[tuple]) -> set[str] | Query:
    code_points = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high > 0x7F:
            return MATCH_ALL
        code_points.update(range(low, high + 1))
    lowercase_chars = {chr(code_point).lower() for code_point in code_points}
    return (
        lowercase_chars if len(lowercase_chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL
    )
