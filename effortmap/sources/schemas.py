"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from __future__ import annotations

from typing import NamedTuple


class RecordField(NamedTuple):
    column: str
    data_type: str
    json_name: str


# Fields extracted from an occurrence record: column name, data type and key in the JSON response.
RECORD_FIELDS = (
    RecordField("occurrence_id", "string", "occurrenceID"),
    RecordField("species", "string", "species"),
    RecordField("genus", "string", "genus"),
    RecordField("family", "string", "family"),
    RecordField("taxon_order", "string", "order"),
    RecordField("taxon_class", "string", "class"),
    RecordField("kingdom", "string", "kingdom"),
    RecordField("latitude", "double", "decimalLatitude"),
    RecordField("longitude", "double", "decimalLongitude"),
    RecordField("country_code", "string", "countryCode"),
    RecordField("state_province", "string", "stateProvince"),
    RecordField("event_date", "string", "eventDate"),
    RecordField("year", "int", "year"),
    RecordField("month", "int", "month"),
    RecordField("day", "int", "day"),
    RecordField("recorded_by", "string", "recordedBy"),
    RecordField("institution_code", "string", "institutionCode"),
    RecordField("basis_of_record", "string", "basisOfRecord"),
    RecordField("occurrence_status", "string", "occurrenceStatus"),
)
RECORD_COLUMNS = tuple(field.column for field in RECORD_FIELDS)
RECORD_SCHEMA = ", ".join(
    f"{field.column} {field.data_type}" for field in RECORD_FIELDS
)

TAXONOMY_COLUMNS = ("genus", "family", "taxon_order", "taxon_class", "kingdom")

PAGE_REQUEST_SCHEMA = (
    "page_id bigint, harvest_id bigint, page_offset int, page_limit int, http_status int,"
    " fetched_at timestamp"
)

TABLE_SCHEMAS = {
    "occurrences": f"{RECORD_SCHEMA}, ingested_at timestamp",
    "harvest_pages": f"{PAGE_REQUEST_SCHEMA}, body string",
    "occurrence_feed": (
        f"message_id bigint, {RECORD_SCHEMA}, taxon_key bigint, class_key bigint,"
        " has_geospatial_issue boolean, last_interpreted timestamp, received_at timestamp"
    ),
    "taxa": (
        "taxon_key bigint, parent_key bigint, accepted_key bigint, taxon_rank string,"
        " taxon_name string, threat_status string"
    ),
    "land_shapes": "shape_id bigint, continent string, ring array<struct<lon double, lat double>>",
    "countries": "country_code string, country_name string, area_km2 double, population bigint",
    "settlements": (
        "settlement_id bigint, settlement_name string, country_code string, latitude double,"
        " longitude double, population bigint"
    ),
    "typed_names": "entry_id bigint, species string",
    "source_batches": "batch_id bigint, last_interpreted timestamp, record_count int",
}
