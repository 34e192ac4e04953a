"""Exceptions raised for missing or invalid input."""

from collections.abc import Iterable


class MissingInputError(FileNotFoundError):
    """Raised when files or tables required by a job do not exist."""

    def __init__(self, input_name: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{input_name} is missing: {', '.join(self.missing)}")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(
        self, missing: Iterable[str], available: Iterable[str], file: str = ""
    ):
        self.missing = sorted(missing)
        self.available = sorted(available)
        super().__init__(
            f"{file and file + ': '}Required columns are missing: {', '.join(self.missing)}. "
            f"Available columns: {', '.join(self.available)}"
        )


class MissingValuesError(ValueError):
    """Raised when model input contains null, NaN or infinite values."""

    def __init__(self, count: int):
        self.count = count
        super().__init__(f"The model input holds {count} missing or non-finite values")
