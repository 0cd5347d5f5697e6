"""Device alerts: from landed envelope lines to the typed 37-column alert table.

A landed line is an envelope `{timestamp, source, lambda_request_id,
environment, [s3_raw_location], payload}`; the alert is `payload` when that is
an object, else the line itself (bare payloads were landed without an
envelope). Each line is parsed once into VARIANT and every column is read from
it, so a load is a single narrow stage with no shuffle.

Staging keeps every input line with a status (`loaded`, `skipped`,
`rejected`), so loaded + skipped + rejected always equals the input and the
alert table, the rejections and the notices all derive from one scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json_values as J
from sluice.functions.text import clean_text, clean_texts, is_blank
from sluice.functions.times import iso_text, parse_iso_utc, utc

# The 29 alert columns: (column, JSON path inside the alert, kind, width in UTF-8 bytes).
# 21 common payload fields, 3 from alertData and 5 from the first trigger.
ALERT_FIELDS = [
    ("version", "$.version", "text", 10),
    ("shared_secret", "$.sharedSecret", "text", 100),
    ("sent_at", "$.sentAt", "timestamp", None),
    ("organization_id", "$.organizationId", "text", 50),
    ("organization_name", "$.organizationName", "text", 200),
    ("organization_url", "$.organizationUrl", "text", 500),
    ("network_id", "$.networkId", "text", 100),
    ("network_name", "$.networkName", "text", 200),
    ("network_url", "$.networkUrl", "text", 500),
    ("network_tags", "$.networkTags", "tags", 1000),
    ("device_serial", "$.deviceSerial", "text", 50),
    ("device_mac", "$.deviceMac", "text", 50),
    ("device_name", "$.deviceName", "text", 200),
    ("device_url", "$.deviceUrl", "text", 500),
    ("device_tags", "$.deviceTags", "tags", 1000),
    ("device_model", "$.deviceModel", "text", 50),
    ("alert_id", "$.alertId", "text", 100),
    ("alert_type", "$.alertType", "text", 200),
    ("alert_type_id", "$.alertTypeId", "text", 100),
    ("alert_level", "$.alertLevel", "text", 50),
    ("occurred_at", "$.occurredAt", "timestamp", None),
    ("alert_config_id", "$.alertData.alertConfigId", "long", None),
    ("alert_config_name", "$.alertData.alertConfigName", "text", 200),
    ("started_alerting", "$.alertData.startedAlerting", "boolean", None),
    ("condition_id", "$.alertData.triggerData[0].conditionId", "long", None),
    ("trigger_ts", "$.alertData.triggerData[0].trigger.ts", "double", None),
    ("trigger_type", "$.alertData.triggerData[0].trigger.type", "text", 50),
    ("trigger_node_id", "$.alertData.triggerData[0].trigger.nodeId", "long", None),
    ("trigger_sensor_value", "$.alertData.triggerData[0].trigger.sensorValue", "double", None),
]

# Envelope columns taken from the line's top level, with their widths.
ENVELOPE_FIELDS = [
    ("timestamp", "$.timestamp", 50),
    ("source", "$.source", 50),
    ("lambda_request_id", "$.lambda_request_id", 100),
    ("environment", "$.environment", 50),
    ("s3_raw_location", "$.s3_raw_location", 500),
]

ALERT_COLUMNS = [name for name, _, _, _ in ALERT_FIELDS]
ENVELOPE_COLUMNS = [name for name, _, _ in ENVELOPE_FIELDS]
TABLE_COLUMNS = ["id", "ingestion_timestamp", *ENVELOPE_COLUMNS, *ALERT_COLUMNS, "payload_json"]

_SPARK_TYPES = {"text": "string", "tags": "string", "timestamp": "timestamp", "long": "bigint",
                "double": "double", "boolean": "boolean"}

TABLE_DDL = ", ".join(
    ["id bigint", "ingestion_timestamp timestamp"]
    + [f"{c} string" for c in ENVELOPE_COLUMNS]
    + [f"{name} {_SPARK_TYPES[kind]}" for name, _, kind, _ in ALERT_FIELDS]
    + ["payload_json string"]
)

# The four keys whose presence marks a v0.1 alert even without a version.
SCHEMA_KEYS = ["alertType", "deviceSerial", "networkId", "organizationId"]


def _extract(alert: Column, fields) -> list[Column]:
    """First projection: one raw extraction per field, so later steps read columns.

    `_s_<name>` is the value as text (null for absent or JSON null); numeric
    kinds are also read straight from the VARIANT as `_v_<name>`.
    """
    cols = []
    for name, path, kind, _ in fields:
        cols.append(F.try_variant_get(alert, path, "string").alias(f"_s_{name}"))
        if kind == "long":
            cols.append(F.try_variant_get(alert, path, "bigint").alias(f"_v_{name}"))
        elif kind == "double":
            cols.append(F.try_variant_get(alert, path, "double").alias(f"_v_{name}"))
    return cols


def _cleaned(fields) -> Column:
    """Second step: `_clean`, the text of every field cleaned in one array lambda.

    Blank values become null and text is cut to the column width in UTF-8
    bytes; element i belongs to fields[i]. One lambda keeps the generated code
    small, where per-column expressions would overflow the JVM method limit.
    """
    values = [F.coalesce(F.col(f"_s_{n}"), F.lit("[]")) if k == "tags" else F.col(f"_s_{n}")
              for n, _, k, _ in fields]
    cleaned = clean_texts(values, [w for _, _, _, w in fields])
    # A one-row generator computes the array once per row: the optimizer does
    # not inline a generator's output into the projection that reads it.
    return F.inline(F.array(F.struct(cleaned.alias("_clean"))))


def _typed_columns(fields, clean: str = "_clean") -> tuple[list[Column], Column]:
    """Third projection: typed columns, and the first column that failed to type.

    A present, non-null, non-blank value that cannot be typed fails, which
    rejects the row; failures are reported in table order.
    """
    cols, failures = [], []
    for i, (name, _, kind, _) in enumerate(fields):
        t = F.col(clean)[i]
        if kind in ("text", "tags"):
            cols.append(t.alias(name))
            continue
        if kind == "timestamp":
            value = parse_iso_utc(t)
        elif kind == "long":  # 12.7 and true would also cast to a long
            value = F.when(t.try_cast("decimal(38,10)") == F.col(f"_v_{name}"), F.col(f"_v_{name}"))
        elif kind == "double":
            value = F.when(~t.isin("true", "false"), F.col(f"_v_{name}"))
        elif kind == "boolean":
            word = F.lower(F.trim(t))
            value = F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
        else:
            raise ValueError(kind)
        cols.append(value.alias(name))
        failures.append((name, t.isNotNull() & value.isNull()))
    first_failed = F.lit(None).cast("string")
    for name, failed in reversed(failures):
        first_failed = F.when(failed, F.lit(name)).otherwise(first_failed)
    return cols, first_failed


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c[:3] in ("_s_", "_v_", "_t_")])


_ENVELOPE_SPEC = [(name, path, "text", width) for name, path, width in ENVELOPE_FIELDS]


@dataclass(frozen=True)
class AlertLoad:
    """One staged load: every input row with its status, ready to split into outputs."""
    staged: DataFrame
    keys: tuple[str, ...]

    def rows(self, with_keys: bool = False) -> DataFrame:
        """The alert table rows (37 columns), optionally with the input's key columns."""
        cols = (list(self.keys) if with_keys else []) + TABLE_COLUMNS
        return self.staged.where(F.col("status") == "loaded").select(*cols)

    def rejections(self) -> DataFrame:
        return self.staged.where(F.col("status") == "rejected").select(
            *self.keys, "column_name", "reason", F.col("record_text").alias("original"))

    def counts(self) -> DataFrame:
        """One row: loaded, skipped, rejected and total input rows."""
        s = F.col("status")
        return self.staged.agg(
            F.count_if(s == "loaded").alias("loaded"),
            F.count_if(s == "skipped").alias("skipped"),
            F.count_if(s == "rejected").alias("rejected"),
            F.count(F.lit(1)).alias("total"),
        )

    def notices(self) -> DataFrame:
        """Alerts of unknown schema and alerts whose triggers cannot be flattened."""
        return schema_notices(self.staged, self.keys)


def parse_records(df: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """keys, record_text, record (VARIANT of the whole text) and alert (payload object or the record)."""
    staged = df.select(*keys, F.col(text_col).alias("record_text"),
                       J.parse(F.col(text_col)).alias("record"))
    return staged.select("*", J.unwrap(F.col("record")).alias("alert"))


def _row_id(df: DataFrame, namespace: str, keys: list[str]) -> Column:
    return F.col("id") if "id" in df.columns else F.xxhash64(F.lit(namespace), *keys)


def stage_alerts(df: DataFrame, text_col: str, keys: list[str], as_of: str | dt.datetime,
                 id_namespace: str, envelope: dict[str, Column] | None = None) -> AlertLoad:
    """Parse, classify and type alert records held as JSON text.

    `keys` identify an input row (for example file_path and line_no). Its `id`
    is the input's column of that name, which tables that are written have.
    Reports, which never show it, go without: there a hash of the keys stands in.
    `envelope` overrides envelope columns (a replay sets its own source).
    """
    staged = parse_records(df.withColumn("id", _row_id(df, id_namespace, keys)), text_col, ["id", *keys])
    staged = staged.select(
        "*",
        *_extract(F.col("record"), _ENVELOPE_SPEC),
        *_extract(F.col("alert"), ALERT_FIELDS),
        F.when(J.is_object(F.col("record")), F.to_json(F.col("alert"))).alias("payload_json"),
    )
    staged = staged.select("*", _cleaned(_ENVELOPE_SPEC + ALERT_FIELDS))
    typed_cols, failed_col = _typed_columns(_ENVELOPE_SPEC + ALERT_FIELDS)
    env_cols, alert_cols = typed_cols[:len(_ENVELOPE_SPEC)], typed_cols[len(_ENVELOPE_SPEC):]
    if envelope:
        env_cols = [envelope[c].cast("string").alias(c) if c in envelope else e
                    for c, e in zip(ENVELOPE_COLUMNS, env_cols)]
    blank = F.coalesce(is_blank(F.col("record_text")), F.lit(True))
    is_obj = J.is_object(F.col("record"))
    staged = staged.select(
        *keys, "record_text", "record", "alert",
        "id", utc(iso_text(as_of)).alias("ingestion_timestamp"),
        *env_cols, *alert_cols, "payload_json",
        F.when(blank, "skipped").when(~is_obj, "rejected").alias("_pre"),
        failed_col.alias("_failed"),
    )
    status = F.coalesce(F.col("_pre"), F.when(F.col("_failed").isNotNull(), "rejected"), F.lit("loaded"))
    reason = (F.when(F.col("_pre") == "rejected", F.lit("not a JSON object"))
              .when(F.col("_pre").isNull() & F.col("_failed").isNotNull(),
                    F.concat(F.lit("cannot type value of "), F.col("_failed"))))
    staged = staged.select(
        "*", status.alias("status"),
        F.when(F.col("_pre").isNull(), F.col("_failed")).alias("column_name"),
        reason.alias("reason"),
    ).drop("_pre", "_failed")
    return AlertLoad(staged, tuple(keys))


def stage_alert_lines(lines: DataFrame, as_of: str | dt.datetime) -> AlertLoad:
    """Stage landed NDJSON lines (file_path, line_no, line)."""
    return stage_alerts(lines, "line", ["file_path", "line_no"], as_of, "alert_lines")


def stage_archive_documents(docs: DataFrame, as_of: str | dt.datetime,
                            source: str = "device_webhook_historical",
                            environment: str = "production") -> AlertLoad:
    """Stage archived documents (object_key, stored_at, document) for a replay.

    The replay tags rows as historical: timestamp is the replay instant,
    source and environment are fixed, and s3_raw_location is the object key.
    lambda_request_id is the document's own, read by the normal envelope rule.
    """
    envelope = {
        "timestamp": F.lit(iso_text(as_of)),
        "source": F.lit(source),
        "environment": F.lit(environment),
        "s3_raw_location": clean_text(F.col("object_key"), 500),
    }
    return stage_alerts(docs, "document", ["object_key"], as_of, "alert_archive", envelope)


# ---------------------------------------------------------------- classification


def schema_version(alert: Column) -> tuple[Column, Column]:
    """('v0.1' or 'unknown', sorted array of the required keys that are absent)."""
    keys = J.object_keys(alert)
    missing = F.filter(F.array(*[F.lit(k) for k in SCHEMA_KEYS]),
                       lambda k: ~F.coalesce(F.array_contains(keys, k), F.lit(False)))
    version = J.field(alert, "$.version")
    v01 = ((J.kind(version) == "string") & (F.try_variant_get(version, "$", "string") == "0.1")) \
        | (F.size(missing) == 0)
    return F.when(F.coalesce(v01, F.lit(False)), "v0.1").otherwise("unknown"), missing


def classify(staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Schema label for every record that is a JSON object."""
    version, missing = schema_version(F.col("alert"))
    return staged.where(J.is_object(F.col("record"))).select(
        *keys, version.alias("schema_version"), missing.alias("missing_keys"))


def flatten_problem(alert: Column) -> Column:
    """True when some triggerData element has a trigger that is null or not an object."""
    triggers = F.try_variant_get(alert, "$.alertData.triggerData", "array<variant>")
    return F.coalesce(F.exists(triggers, lambda t: ~J.is_object(J.field(t, "$.trigger"))), F.lit(False))


def notice_kinds() -> Column:
    """The kinds of notices that a staged record gives: 'unknown_schema', 'flatten_error', both or none."""
    version, _ = schema_version(F.col("alert"))
    return F.when(J.is_object(F.col("record")), F.array_compact(F.array(
        F.when(version == "unknown", F.lit("unknown_schema")),
        F.when(flatten_problem(F.col("alert")), F.lit("flatten_error")),
    )))


def schema_notices(staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Notices with the alert JSON, one for each of the record's kinds."""
    kinds = F.col("notice_kinds") if "notice_kinds" in staged.columns else notice_kinds()
    return staged.select(*keys, F.explode(kinds).alias("kind"), F.col("payload_json").alias("payload"))


# ---------------------------------------------------------------- other shapes


def compact_rows(lines: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Seven never-null text columns of the compact lakehouse table, one row per JSON-object line, with its keys.

    The alert type is read inside alertData first and on the payload second.
    """
    df = lines.select("file_path", "line_no", J.parse(F.col("line")).alias("r")).where(J.is_object(F.col("r")))
    p = F.when(J.is_object(J.field(F.col("r"), "$.payload")), J.field(F.col("r"), "$.payload")) \
        .otherwise(F.parse_json(F.lit("{}")))
    a = F.when(J.is_object(J.field(p, "$.alertData")), J.field(p, "$.alertData")) \
        .otherwise(F.parse_json(F.lit("{}")))

    def text(v: Column, path: str) -> Column:
        return J.as_text(J.field(v, path))

    return df.select(
        "file_path", "line_no",
        F.coalesce(text(F.col("r"), "$.timestamp"), F.lit(iso_text(as_of))).alias("timestamp"),
        F.coalesce(text(a, "$.alertType"), text(p, "$.alertType"), F.lit("")).alias("alert_type"),
        F.coalesce(text(p, "$.organizationName"), F.lit("")).alias("organization_name"),
        F.coalesce(text(p, "$.networkName"), F.lit("")).alias("network_name"),
        F.coalesce(text(p, "$.deviceSerial"), F.lit("")).alias("device_serial"),
        F.to_json(a).alias("alert_data"),
        F.to_json(F.col("r")).alias("raw_payload"),
    )


def explode_triggers(lines: DataFrame) -> DataFrame:
    """One row per trigger of each enveloped alert, with its line's keys; alerts without triggers appear once.

    Alert and alertData fields are lifted to the top level; a lifted name that
    collides with an envelope column is prefixed with 'alert_data_'.
    """
    rec = J.parse(F.col("line"))
    df = lines.select("file_path", "line_no", rec.alias("r"), J.field(rec, "$.payload").alias("p")).where(J.is_object(F.col("p")))
    triggers = F.try_variant_get(F.col("p"), "$.alertData.triggerData", "array<variant>")
    df = df.select("file_path", "line_no", "r", "p", F.posexplode_outer(triggers).alias("trigger_index", "t"))
    trig = J.field(F.col("t"), "$.trigger")

    def text(v: Column, path: str) -> Column:
        return J.as_text(J.field(v, path))

    alert_ts = J.field(F.col("p"), "$.alertData.timestamp")
    return df.select(
        "file_path", "line_no",
        text(F.col("r"), "$.lambda_request_id").alias("lambda_request_id"),
        text(F.col("p"), "$.alertId").alias("alert_id"),
        text(F.col("p"), "$.alertTypeId").alias("alert_type_id"),
        text(F.col("p"), "$.deviceSerial").alias("device_serial"),
        parse_iso_utc(text(F.col("p"), "$.occurredAt")).alias("alert_occurred_at"),
        F.col("trigger_index").cast("int").alias("trigger_index"),
        F.try_variant_get(F.col("t"), "$.conditionId", "bigint").alias("condition_id"),
        F.try_variant_get(trig, "$.ts", "double").alias("event_timestamp"),
        F.try_variant_get(trig, "$.type", "string").alias("sensor_type"),
        F.try_variant_get(trig, "$.nodeId", "bigint").alias("node_id"),
        F.try_variant_get(trig, "$.sensorValue", "double").alias("sensor_value"),
        text(F.col("r"), "$.timestamp").alias("alert_timestamp"),
        text(F.col("r"), "$.source").alias("alert_source"),
        text(F.col("p"), "$.version").alias("webhook_version"),
        text(F.col("p"), "$.sentAt").alias("alert_sent_at"),
        text(F.col("p"), "$.alertLevel").alias("alert_level"),
        text(F.col("p"), "$.alertType").alias("alert_type"),
        F.try_variant_get(F.col("p"), "$.alertData.alertConfigId", "bigint").alias("alert_config_id"),
        J.as_text(alert_ts).alias("alert_data_timestamp"),
    )


def secret_check(staged: DataFrame, keys: tuple[str, ...], expected_secret: str) -> DataFrame:
    """Whether each JSON-object record carries exactly the expected shared secret."""
    secret = J.field(F.col("alert"), "$.sharedSecret")
    ok = (J.kind(secret) == "string") & (F.try_variant_get(secret, "$", "string") == F.lit(expected_secret))
    return staged.where(J.is_object(F.col("record"))).select(
        *keys, J.as_text(J.field(F.col("record"), "$.lambda_request_id")).alias("lambda_request_id"),
        F.coalesce(ok, F.lit(False)).alias("secret_ok"))


def contract_violations(alert: Column) -> Column:
    """Sorted list of 'missing:K', 'type:K' and 'width:K' problems of one alert."""
    checks = []
    for key in ["organizationId", "networkId", "deviceSerial", "alertType", "occurredAt"]:
        v = J.field(alert, f"$.{key}")
        t = J.as_text(v)
        bad = v.isNull() | (J.kind(v) == "null") | ((J.kind(v) == "string") & is_blank(t))
        checks.append(F.when(bad, F.lit(f"missing:{key}")))
    for key in ["sentAt", "occurredAt"]:
        v = J.field(alert, f"$.{key}")
        ok = (J.kind(v) == "string") & parse_iso_utc(J.as_text(v)).isNotNull()
        checks.append(F.when(v.isNotNull() & (J.kind(v) != "null") & ~F.coalesce(ok, F.lit(False)),
                             F.lit(f"type:{key}")))
    cfg = J.field(alert, "$.alertData.alertConfigId")
    checks.append(F.when(cfg.isNotNull() & (J.kind(cfg) != "null") & (J.kind(cfg) != "integer"),
                         F.lit("type:alertConfigId")))
    started = J.field(alert, "$.alertData.startedAlerting")
    started_ok = (J.kind(started) == "boolean") | \
        ((J.kind(started) == "string") & J.as_text(started).isin("true", "false"))
    checks.append(F.when(started.isNotNull() & (J.kind(started) != "null") & ~F.coalesce(started_ok, F.lit(False)),
                         F.lit("type:startedAlerting")))
    for key in ["deviceName", "networkName", "organizationName"]:
        t = J.as_text(J.field(alert, f"$.{key}"))
        checks.append(F.when(F.coalesce(F.octet_length(t) > 200, F.lit(False)), F.lit(f"width:{key}")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_contract(staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return staged.where(J.is_object(F.col("record"))).select(
        *keys, contract_violations(F.col("alert")).alias("violations"))


# ---------------------------------------------------------------- repair


def naive_rows(lines: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The table a name-matching loader gives: each column from the line's top-level key of that name.

    Values are typed like a proper load, but failures become null instead of
    rejecting the row; payload_json is the payload object's JSON, else null.
    """
    rec = J.parse(F.col("line"))
    df = lines.select("file_path", "line_no", _row_id(lines, "alert_lines", ["file_path", "line_no"]).alias("id"), rec.alias("r")) \
        .where(J.is_object(F.col("r")))
    flat = [(name, f"$.{name}", "text" if kind == "tags" else kind, width)
            for name, _, kind, width in ALERT_FIELDS]
    payload = J.field(F.col("r"), "$.payload")
    df = df.select("*", *_extract(F.col("r"), _ENVELOPE_SPEC), *_extract(F.col("r"), flat),
                   F.when(J.is_object(payload), F.to_json(payload)).alias("payload_json"))
    df = df.select("*", _cleaned(_ENVELOPE_SPEC + flat))
    typed_cols, _ = _typed_columns(_ENVELOPE_SPEC + flat)
    return df.select(
        "file_path", "line_no",
        "id", utc(iso_text(as_of)).alias("ingestion_timestamp"),
        *typed_cols, "payload_json",
    )


def repair_columns(table: DataFrame) -> DataFrame:
    """Re-derive the 29 alert columns from payload_json where device name or alert type is null.

    One pass, no join: each column becomes `when(broken, fresh).otherwise(old)`.
    Rows whose payload_json does not parse as an object keep every value. Adds
    a boolean `repaired`.
    """
    df = table.select("*", J.parse(F.col("payload_json")).alias("_alert"))
    df = df.select("*", (F.col("payload_json").isNotNull() & J.is_object(F.col("_alert"))
                         & (F.col("device_name").isNull() | F.col("alert_type").isNull())).alias("repaired"))
    df = df.select("*", *_extract(F.col("_alert"), ALERT_FIELDS))
    df = df.select("*", _cleaned(ALERT_FIELDS))
    fresh, _ = _typed_columns(ALERT_FIELDS)
    fresh_by_name = dict(zip(ALERT_COLUMNS, fresh))
    out = []
    for c in table.columns:
        if c in fresh_by_name:
            out.append(F.when(F.col("repaired"), fresh_by_name[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out, "repaired")
