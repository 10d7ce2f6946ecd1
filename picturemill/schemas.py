"""Schemas for the input tables and their embedded JSON documents."""

TABLE_SCHEMAS = {
    "graph_triples": "subj string, pred string, obj string, lang string",
    "country_labels": "country string, lang string, country_name string",
    "catalog_responses": "response_id bigint, received_at timestamp_ntz, json_text string",
    "http_responses": "url string, status_code int, redirect_to string, content_type string, payload binary",
    "image_files": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "camera_files": "file_name string, modified_at timestamp_ntz, file_bytes binary",
    "exif_tag_names": "raw_key string, exif_key string",
    "exif_value_labels": "raw_key string, raw_value string, value_label string",
    "sidecar_files": "file_name string, modified_at timestamp_ntz, json_text string",
    "tag_entries": "entry_id bigint, entered_at timestamp_ntz, user_id bigint, image_file string, tag string",
    "selections": "event_id bigint, submitted_at timestamp_ntz, user_id bigint, image_path string, selected boolean",
    "color_names": "color_name string, r int, g int, b int",
}

# Column name -> (JSON path, type). Older sidecars store their tags as a list.
SIDECAR_FIELDS = {
    "exif": ("exif", "map<string,string>"),
    "origin_country": ("metadata.originCountry", "string"),
    "orientation": ("metadata.orientation", "string"),
    "dominant_colors": ("metadata.dominant_colors", "array<string>"),
    "tag_votes": ("tags", "map<string,bigint>"),
    "tag_list": ("tags", "array<string>"),
}

# Column name -> catalog query variable.
CATALOG_VARIABLES = {
    "item": "patisserie",
    "item_label": "patisserieLabel",
    "url": "image",
    "country": "country",
    "country_label": "countryLabel",
}

_BINDING_FIELDS = ",".join(
    f"{variable}:struct<value:string>" for variable in CATALOG_VARIABLES.values()
)
CATALOG_RESPONSE_FIELDS = {
    "bindings": ("results.bindings", f"array<struct<{_BINDING_FIELDS}>>")
}

ERRORS_SCHEMA = "stage string, subject string, reason string, detail string"
