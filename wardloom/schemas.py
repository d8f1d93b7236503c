"""Schemas for raw records and stored tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

Columns = Mapping[str, str]

# Internal columns that jobs use alongside a record's feature columns.
_RESERVED_NAMES = frozenset(
    """archive_id data_version decision features file_block_start file_path has_payload inputs label line line_no
    margin message_id model_name outcome payload position prediction probability reason sent_at split stored_at
    topic uid use_case verdict_id""".split()
)


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


def to_ddl(columns: Columns) -> str:
    """Return the DDL schema string for `columns`, preserving their order."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def column_names(keys: Sequence[str]) -> list[str]:
    """Map each payload key or header name to a safe column name, leaving safe keys unchanged.

    Spark column names are case-insensitive, and jobs reserve some names. Keys that would collide are percent-encoded.
    """
    key_counts = Counter(key.lower() for key in keys)

    def is_safe(key: str) -> bool:
        has_collision = key.lower() in _RESERVED_NAMES or key_counts[key.lower()] > 1
        return not has_collision and key[:1] not in ("", "_") and "%" not in key

    return [key if is_safe(key) else "%" + key.encode().hex("%") for key in keys]


def get_source_key(column: str) -> str:
    """Decode a name produced by `column_names` to its original payload key or header name."""
    return (
        "" if column == "%" else unquote(column) if column.startswith("%") else column
    )


# Feature columns for each record type, in file order. Collinearity pruning depends on this order.
CONNECTION_FEATURES = {
    **_columns_of_type("bigint", "duration"),
    **_columns_of_type("string", "protocol_type service flag"),
    **_columns_of_type(
        "bigint",
        """src_bytes dst_bytes land wrong_fragment urgent hot num_failed_logins logged_in num_compromised
        root_shell su_attempted num_root num_file_creations num_shells num_access_files num_outbound_cmds
        is_host_login is_guest_login conn_count srv_count""",
    ),
    **_columns_of_type(
        "double",
        "serror_rate srv_serror_rate rerror_rate srv_rerror_rate same_srv_rate diff_srv_rate srv_diff_host_rate",
    ),
    **_columns_of_type("bigint", "dst_host_count dst_host_srv_count"),
    **_columns_of_type(
        "double",
        """dst_host_same_srv_rate dst_host_diff_srv_rate dst_host_same_src_port_rate
        dst_host_srv_diff_host_rate dst_host_serror_rate dst_host_srv_serror_rate dst_host_rerror_rate
        dst_host_srv_rerror_rate""",
    ),
}

EXECUTABLE_FEATURES = {
    **_columns_of_type(
        "bigint",
        """machine size_of_optional_header file_characteristics major_linker_version minor_linker_version
        size_of_code size_of_initialized_data size_of_uninitialized_data address_of_entry_point base_of_code
        base_of_data image_base section_alignment file_alignment major_os_version minor_os_version
        major_image_version minor_image_version major_subsystem_version minor_subsystem_version size_of_image
        size_of_headers check_sum subsystem dll_characteristics size_of_stack_reserve size_of_stack_commit
        size_of_heap_reserve size_of_heap_commit loader_flags number_of_rva_and_sizes sections_nb""",
    ),
    **_columns_of_type(
        "double",
        "sections_mean_entropy sections_min_entropy sections_max_entropy sections_mean_rawsize",
    ),
    **_columns_of_type("bigint", "sections_min_rawsize sections_max_rawsize"),
    **_columns_of_type("double", "sections_mean_virtualsize"),
    **_columns_of_type(
        "bigint",
        """sections_min_virtualsize sections_max_virtualsize imports_nb_dll imports_nb imports_nb_ordinal
        export_nb resources_nb""",
    ),
    **_columns_of_type(
        "double",
        "resources_mean_entropy resources_min_entropy resources_max_entropy resources_mean_size",
    ),
    **_columns_of_type(
        "bigint",
        "resources_min_size resources_max_size load_configuration_size version_information_size",
    ),
}

URL_SCAN_FEATURES = {
    **_columns_of_type(
        "bigint",
        "length_url length_hostname nb_dots nb_hyphens nb_at nb_qm nb_eq nb_slash nb_percent nb_or nb_www uses_https",
    ),
    **_columns_of_type("double", "ratio_digits_url"),
    **_columns_of_type("bigint", "lure_words shortened nb_redirects nb_links"),
    **_columns_of_type(
        "double",
        """ratio_internal_links ratio_external_links ratio_null_links ratio_internal_redirects
        ratio_internal_errors ratio_external_errors""",
    ),
    **_columns_of_type(
        "bigint",
        "nb_external_css login_form external_favicon submits_to_email blank_form_handler hidden_iframe popup_window",
    ),
    **_columns_of_type("double", "safe_anchor"),
    **_columns_of_type(
        "bigint",
        """empty_title domain_in_title domain_in_copyright registration_days domain_age_days traffic_rank
        dns_missing not_indexed page_score""",
    ),
}

FLOW_FEATURES = {
    **_columns_of_type("double", "dur"),
    **_columns_of_type("string", "proto service state"),
    **_columns_of_type(
        "double",
        """spkts dpkts sbytes dbytes rate sttl dttl sload sloss dloss sjit swin tcprtt smean dmean trans_depth
        ct_srv_src ct_dst_ltm ct_dst_ports ct_state_ttl is_same_endpoint""",
    ),
}

# Full raw record schemas: identifiers, features and targets.
CONNECTION_RECORD = {**CONNECTION_FEATURES, "outcome": "string"}
EXECUTABLE_RECORD = {
    "file_name": "string",
    "md5": "string",
    **EXECUTABLE_FEATURES,
    "legitimate": "bigint",
}
URL_SCAN_RECORD = {"url": "string", **URL_SCAN_FEATURES, "status": "string"}
FLOW_RECORD = {**FLOW_FEATURES, "attack_cat": "string", "label": "double"}

RECORD_KEY = ["use_case", "uid"]
VERSION_KEY = ["use_case", "data_version"]
MODEL_KEY = ["use_case", "model_name", "data_version"]

# Lineage columns: `message_id` identifies a row's source message and `verdict_id` the verdict applied to it.
FEATURE_STORE = """
    uid string, use_case string, features string, outcome int, stored_at timestamp_ntz,
    message_id bigint, verdict_id bigint"""

PREDICTIONS = """
    uid string, use_case string, prediction int, confirmed int,
    model_name string, data_version bigint, margin double, n_boxes int, message_id bigint, verdict_id bigint"""

DATASET_VERSIONS = """
    data_version bigint, use_case string, created_at timestamp_ntz, n_features int, column_types string,
    factors array<struct<feature string, kind string, boxcox_lambda double, mean double, sd double,
                         categories array<string>, code_table string, code_table_size bigint>>"""

MODEL_REGISTRY = """
    model_name string, data_version bigint, use_case string, uri string, in_use boolean,
    accuracy double, f1 double, precision_score double, recall_score double, train_time double, test_time double,
    map50_95 double, map50 double, map75 double, created_at timestamp_ntz,
    coefficients array<struct<class_id int, intercept double, weights array<double>>>"""

VERDICTS = """
    verdict_id bigint, uid string, use_case string, verdict string, corrected_label int, reviewed_at timestamp_ntz"""

MESSAGES = "message_id bigint, use_case string, topic string, sent_at timestamp_ntz, payload string"
DEAD_LETTERS = (
    "message_id bigint, use_case string, topic string, reason string, payload string"
)
QUARANTINE = (
    "archive_id bigint, file_path string, line_no bigint, line string, reason string"
)
ALERTS = "use_case string, alert string, created_at timestamp_ntz"
ARCHIVES = "archive_id bigint, file_name string, zip_bytes binary"

DETECTED_BOXES = "array<struct<class_id int, confidence double, x1 double, y1 double, x2 double, y2 double>>"
IMAGES = f"""
    uid string, width int, height int,
    drawn array<struct<class_id int, x1 int, y1 int, x2 int, y2 int>>, detected {DETECTED_BOXES}"""
LABELLED_PICTURES = (
    "image_name string, image binary, label_name string, label binary, split string"
)
