"""Mapping from logical roles to column names in a people dataset."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role, so cleaning and feature engineering work on any people dataset."""

    id: str = "record_id"
    name: str = "person_name"
    worth: str = "final_worth"
    category: str = "category"
    country: str = "country"
    age: str = "age"
    gender: str = "gender"
    outcome: str = "self_made"
    other_numbers: tuple[str, ...] = ("birth_year",)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns required to clean a dataset."""
        return (
            self.id,
            self.name,
            self.worth,
            self.category,
            self.country,
            self.age,
            self.gender,
            self.outcome,
        )

    @property
    def numbers(self) -> tuple[str, ...]:
        """The numeric columns that are ingested as strings."""
        return (self.worth, self.age, *self.other_numbers)


PEOPLE = ColumnRoles()
