"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame

SCHEMAS = {
    "patients": {
        "subject_id": "bigint",
        "gender": "string",
        "dob": "timestamp_ntz",
        "dod": "timestamp_ntz",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "admission_type": "string",
    },
    "icustays": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "first_careunit": "string",
        "intime": "timestamp_ntz",
        "outtime": "timestamp_ntz",
    },
    "sapsiiicu": {
        "subject_id": "bigint",
        "intime": "timestamp_ntz",
        "outtime": "timestamp_ntz",
        "sapsii": "int",
    },
    "noteevents": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "chartdate": "timestamp_ntz",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "category": "string",
        "text": "string",
    },
    "note_dump": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "stop_words": {"term": "string"},
    "topic_weights": {
        "term": "string",
        "weights": "array<double>",
        "lowercase": "boolean",
    },
}

CLINICAL_TABLES = ("patients", "admissions", "icustays", "sapsiiicu", "noteevents")

# These columns are filled with nulls if a source doesn't provide them.
OPTIONAL_COLUMNS = {
    "dischtime",
    "admission_type",
    "first_careunit",
    "chartdate",
    "storetime",
    "category",
    "lowercase",
}

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_ACCEPTED_TYPES = {
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
    "string": {"string"},
    "boolean": {"boolean"},
    "timestamp_ntz": {"timestamp_ntz", "timestamp", "date"},
    "array<double>": {"array<double>", "array<float>"},
}


class SchemaError(ValueError):
    """Raised when an input table is missing a required column or has an incompatible column type."""


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a Spark DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def validate_columns(df: DataFrame, table: str) -> None:
    """Raise a ``SchemaError`` listing any missing required columns and type mismatches. Names are case-insensitive."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = []
    for column, expected_type in SCHEMAS[table].items():
        if column not in actual_types and column not in OPTIONAL_COLUMNS:
            errors.append(f"column '{column}' ({expected_type}) is missing")
        elif (
            column in actual_types
            and actual_types[column] not in _ACCEPTED_TYPES[expected_type]
        ):
            errors.append(
                f"column '{column}' is {actual_types[column]} but must be {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table '{table}' can't be used: {'; '.join(errors)}.")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate the schema, then select the expected columns with lowercase names and cast to the expected types."""
    validate_columns(df, table)
    quoted_names = {column.lower(): f"`{column}`" for column in df.columns}
    actual_fields = set(df.dtypes)
    select_exprs = [
        (
            column
            if (column, dtype) in actual_fields
            else f"CAST({quoted_names.get(column, 'NULL')} AS {dtype}) AS {column}"
        )
        for column, dtype in SCHEMAS[table].items()
    ]
    return df.selectExpr(*select_exprs)
