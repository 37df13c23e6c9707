"""Expected schemas for the source extracts."""

from pyspark.sql import DataFrame

SCHEMAS: dict[str, dict[str, str]] = {
    "clinical_events": {
        "event_id": "bigint",
        "patient_id": "bigint",
        "admit_date": "date",
        "discharge_date": "date",
        "event_type": "string",
        "region": "string",
        "office_name": "string",
        "diagnosis": "string",
        "cost": "decimal(18,2)",
    },
    "authorizations": {
        "authorization_id": "bigint",
        "patient_id": "bigint",
        "auth_start_date": "date",
        "auth_end_date": "date",
        "auth_type": "string",
        "payer": "string",
    },
    "claims": {
        "claim_id": "bigint",
        "patient_id": "bigint",
        "service_date": "date",
        "npi": "string",
        "payer": "string",
        "procedure_code": "string",
        "amount": "decimal(18,2)",
        "claim_status": "string",
        "received_at": "timestamp_ntz",
    },
    "hie_encounters": {
        "hie_encounter_id": "bigint",
        "patient_id": "bigint",
        "encounter_start": "date",
        "encounter_end": "date",
        "facility": "string",
        "notified_at": "timestamp_ntz",
    },
    "admissions": {
        "admission_id": "bigint",
        "patient_id": "bigint",
        "admit_date": "date",
        "discharge_date": "date",
        "diagnosis": "string",
        "region": "string",
        "office_name": "string",
        "patient_age": "int",
        "disposition": "string",
        "recorded_at": "timestamp_ntz",
    },
    "source_events": {
        "record_id": "bigint",
        "patient_id": "bigint",
        "event_date": "date",
        "created_timestamp": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "event_type": "string",
        "cost": "decimal(18,2)",
        "note": "string",
    },
    "eligibility_npis": {
        "npi": "string",
        "provider_name": "string",
        "first_seen_date": "date",
        "member_count": "int",
    },
    "reference_providers": {
        "npi": "string",
        "provider_name": "string",
        "specialty": "string",
        "status": "string",
        "added_date": "date",
        "last_claim_date": "date",
        "city": "string",
        "replaced_by_npi": "string",
    },
    "crm_providers": {
        "crm_id": "bigint",
        "npi": "string",
        "provider_name": "string",
        "specialty": "string",
        "city": "string",
        "email": "string",
        "updated_at": "timestamp_ntz",
    },
    "claims_providers": {
        "npi": "string",
        "provider_name": "string",
    },
    "payer_rosters": {
        "payer": "string",
        "npi": "string",
        "effective_date": "date",
        "term_date": "date",
    },
    "eligibility_files": {
        "line_id": "bigint",
        "payer": "string",
        "file_date": "date",
        "raw_line": "string",
    },
    "member_crosswalk": {
        "link_id": "bigint",
        "payer": "string",
        "member_id": "string",
        "patient_id": "bigint",
        "linked_at": "timestamp_ntz",
    },
    "discharge_abstracts": {
        "abstract_id": "bigint",
        "patient_id": "bigint",
        "admit_date": "date",
        "discharge_date": "date",
        "diagnosis": "string",
        "region": "string",
        "office_name": "string",
        "patient_age": "int",
        "planned": "boolean",
        "disposition": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a source extract has a missing column or a data type mismatch."""


def schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )


def check_schema(df: DataFrame, table_name: str) -> None:
    """Raise :class:`SchemaError` listing any missing or mistyped columns. Extras are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
        for column, data_type in SCHEMAS[table_name].items()
        if actual_types.get(column) != data_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
