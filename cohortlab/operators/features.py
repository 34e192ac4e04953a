"""Feature engineering and model feature lists, shared by training and scoring."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import age_group_name, age_group_order
from cohortlab.operators.combining import join_lookup
from cohortlab.roles import PEOPLE, ColumnRoles
from cohortlab.workspace import measure

MILLIONS_PER_BILLION = 1000
DEFAULT_CONTINENT = "Other"

CATEGORICAL_FIELDS = ("category", "country", "gender", "continent")
ENCODED_COLUMNS = tuple(f"{field}_enc" for field in CATEGORICAL_FIELDS)

# Cleaned input columns from which all features are derived.
FEATURE_INPUTS = ("final_worth", "age", "category", "country", "gender", "self_made")


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered features, its target, and the columns that would cause target leakage."""

    name: str
    features: tuple[str, ...]
    target: str | None = None
    leaks: tuple[str, ...] = ()
    is_binary: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.features, self.target] if self.target else list(self.features)

    def complete(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing feature or target."""
        return df.dropna(subset=self.columns)


CLASSIFIER = ModelInputs(
    "clf",
    ("age", "log_worth", "wealth_per_decade", *ENCODED_COLUMNS),
    "self_made",
    leaks=("self_made",),
    is_binary=True,
)
REGRESSOR = ModelInputs(
    "reg",
    ("age", "self_made", *ENCODED_COLUMNS),
    "log_worth",
    leaks=("final_worth", "log_worth", "wealth_per_decade"),
)
SEGMENTS = ModelInputs("cluster", ("age", "log_worth", "self_made", *ENCODED_COLUMNS))
MODELS = (CLASSIFIER, REGRESSOR, SEGMENTS)


def to_billions(millions: Column | str) -> Column:
    """Convert from millions, the storage unit, to billions for display."""
    return (
        F.col(millions) if isinstance(millions, str) else millions
    ) / MILLIONS_PER_BILLION


def with_derived_measures(df: DataFrame, roles: ColumnRoles = PEOPLE) -> DataFrame:
    """Add `log_worth`, `age_group` and `wealth_per_decade`. Undefined values are null."""
    worth, age = F.col(roles.worth), F.col(roles.age)
    return df.withColumns(
        {
            "log_worth": F.log1p(worth),
            "age_group": age_group_name(age_group_order(age)),
            "wealth_per_decade": F.try_divide(worth, age / 10),
        }
    )


def with_continent(
    df: DataFrame, countries_df: DataFrame, roles: ColumnRoles = PEOPLE
) -> DataFrame:
    """Join the country lookup. Null or unmatched countries get the continent 'Other'."""
    lookup = measure(
        countries_df.dropna(subset="country").withColumnRenamed(
            "country", roles.country
        )
    )
    joined_df = join_lookup(df, lookup, [roles.country], spread_by=F.struct("*"))
    return joined_df.fillna({"continent": DEFAULT_CONTINENT})


def derive_features(
    df: DataFrame, countries_df: DataFrame, roles: ColumnRoles = PEOPLE
) -> DataFrame:
    """Add `log_worth`, `age_group`, `wealth_per_decade` and `continent` to cleaned data."""
    derived_df = with_derived_measures(df, roles)
    enriched_df = with_continent(
        derived_df, countries_df.select("country", "continent"), roles
    )
    return enriched_df.select(*derived_df.columns, "continent")


def feature_lists() -> dict[str, list[str]]:
    """Return the feature manifest, mapping each model name to its ordered features."""
    return {model.name: list(model.features) for model in MODELS}


def model_matrices(encoded_df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per model and complete record, with the feature vector and target."""
    model_structs = [
        F.struct(
            F.lit(model.name).alias("model_name"),
            F.array(*model.features).cast("array<double>").alias("features"),
            (F.col(model.target) if model.target else F.lit(None))
            .cast("double")
            .alias("target"),
            (sum(F.isnull(name).cast("int") for name in model.columns) == 0).alias(
                "complete"
            ),
        )
        for model in MODELS
    ]
    return (
        encoded_df.select(id_col, F.inline(F.array(*model_structs)))
        .filter("complete")
        .select("model_name", id_col, "features", "target")
    )
