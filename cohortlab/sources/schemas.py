"""Schema definitions for all input tables."""

from dataclasses import dataclass

from cohortlab import roles


@dataclass(frozen=True)
class Table:
    """A table's name, column types and required columns (all columns by default)."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.file_name}"


PEOPLE = Table(
    "people",
    {
        "record_id": "bigint",
        "person_name": "string",
        "final_worth": "string",
        "category": "string",
        "country": "string",
        "age": "string",
        "gender": "string",
        "self_made": "string",
        "birth_year": "string",
        "list_rank": "int",
        "city": "string",
        "organization": "string",
        "job_title": "string",
        "notes": "string",
        "country_cpi": "double",
        "country_life_expectancy": "double",
        "country_tax_rate": "double",
        "country_population": "bigint",
        "listed_at": "timestamp",
    },
    required=roles.PEOPLE.required,
)

# Maps CSV header names to table column names.
CSV_HEADERS = {
    "personName": "person_name",
    "finalWorth": "final_worth",
    "category": "category",
    "country": "country",
    "age": "age",
    "gender": "gender",
    "selfMade": "self_made",
    "birthYear": "birth_year",
    "rank": "list_rank",
    "organization": "organization",
    "title": "job_title",
}
REQUIRED_CSV_HEADERS = sorted(
    header for header, column in CSV_HEADERS.items() if column in PEOPLE.required
)

PEOPLE_CSV = Table(
    "people_csv",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)

COUNTRIES = Table(
    "countries", {"country": "string", "continent": "string", "iso3": "string"}
)

SCORE_REQUESTS = Table(
    "score_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "body": "string",
    },
)

HOLDOUT_PREDICTIONS = Table(
    "holdout_predictions",
    {
        "prediction_id": "bigint",
        "candidate": "string",
        "split_name": "string",
        "logged_at": "timestamp",
        "self_made": "int",
        "probability": "double",
        "log_worth": "double",
        "log_worth_predicted": "double",
    },
)

RUN_FILES = Table(
    "run_files",
    {
        "file_id": "bigint",
        "run_id": "bigint",
        "file_name": "string",
        "written_at": "timestamp",
        "size_bytes": "bigint",
        "file_text": "string",
    },
)

# Artifacts written by a training run and required for scoring.
CLASSIFIER_FILE = "classifier.model"
REGRESSOR_FILE = "regressor.model"
SEGMENTS_FILE = "clusterer.model"
ENCODER_FILE = "feature_encoder.model"
MANIFEST_FILE = "feature_cols.json"
METRICS_FILE = "metrics.json"
RUN_ARTIFACTS = (
    CLASSIFIER_FILE,
    REGRESSOR_FILE,
    SEGMENTS_FILE,
    ENCODER_FILE,
    MANIFEST_FILE,
    METRICS_FILE,
)

EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)

SAVED_MANIFEST = Table(
    "saved_manifest",
    {
        "model_name": "string",
        "features": "array<string>",
        "base_score": "double",
        "quality": "double",
    },
)

SAVED_VOCABULARIES = Table(
    "saved_vocabularies", {"field_name": "string", "known_values": "array<string>"}
)

SAVED_TREES = Table(
    "saved_trees",
    {
        "tree_id": "bigint",
        "model_name": "string",
        "nodes": "array<struct<feature_pos: int, threshold: double, left_node: int,"
        " right_node: int, leaf_value: double, cover: double>>",
    },
)

SAVED_SEGMENTS = Table(
    "saved_segments",
    {
        "feature": "string",
        "feature_mean": "double",
        "feature_scale": "double",
        "centres": "array<double>",
    },
)
