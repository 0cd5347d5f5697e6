"""Transport records: base64 batches of JSON lines, decoded with a status per record.

Strict decoding marks each record Ok, Dropped or ProcessingFailed and keeps a
failure's original data. Lenient decoding also accepts gzip (the one step
that needs Python: an Arrow-batched UDF that only sees gzip rows), falls back
to Latin-1 for bytes that are not UTF-8, and wraps non-JSON text.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sluice.functions import json_values as J
from sluice.functions.text import is_blank
from sluice.functions.times import iso_text

GZIP_MAGIC = bytes([0x1F, 0x8B])


def strict_base64(data: Column) -> Column:
    """Standard base64 with padding to bytes; anything else gives null."""
    shaped = data.rlike(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    return F.when(shaped, F.try_to_binary(data, F.lit("base64")))


def to_base64(b: Column) -> Column:
    """Base64 text without line breaks."""
    return F.regexp_replace(F.base64(b), r"[\r\n]", "")


def utf8_text(b: Column) -> Column:
    """Bytes read as UTF-8, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def decode_strict(records: DataFrame) -> DataFrame:
    """record_id, result, lines, out_data (and the input data) per record."""
    raw = strict_base64(F.col("data"))
    text = utf8_text(raw)
    df = records.select("record_id", "data", text.alias("text"))
    lines = F.filter(F.split(F.col("text"), r"\r?\n"), lambda l: ~is_blank(l))
    df = df.select("record_id", "data", "text", lines.alias("lines_arr"))
    all_json = F.forall("lines_arr", lambda l: J.parse(l).isNotNull())
    result = (F.when(F.col("text").isNull(), "ProcessingFailed")
              .when(is_blank(F.col("text")), "Dropped")
              .when(all_json, "Ok")
              .otherwise("ProcessingFailed"))
    ndjson = F.concat(F.array_join(F.transform("lines_arr", lambda l: F.to_json(J.parse(l))), "\n"), F.lit("\n"))
    out = df.select("record_id", "data", result.alias("result"), "lines_arr")
    return out.select(
        "record_id", "result",
        F.when(F.col("result") == "Ok", F.size("lines_arr")).cast("int").alias("lines"),
        F.when(F.col("result") == "Ok", to_base64(F.encode(ndjson, "UTF-8"))).otherwise(F.col("data")).alias("out_data"),
        "data",
    )


@F.pandas_udf(BinaryType())
def gunzip(blobs: pd.Series) -> pd.Series:
    """Decompress whole gzip streams; a cut-off or corrupt stream gives null."""
    def one(b):
        if b is None:
            return None
        try:
            d = zlib.decompressobj(16 + zlib.MAX_WBITS)
            out = d.decompress(bytes(b)) + d.flush()
            if not d.eof:
                return None
            while d.unused_data:
                rest = d.unused_data
                d = zlib.decompressobj(16 + zlib.MAX_WBITS)
                out += d.decompress(rest) + d.flush()
                if not d.eof:
                    return None
            return out
        except (zlib.error, EOFError, gzip.BadGzipFile):
            return None
    return blobs.map(one)


def decode_lenient(records: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """record_id, result, kind, text, output (the delivered JSON) and data per record."""
    raw = strict_base64(F.col("data"))
    df = records.select("record_id", "data", raw.alias("raw"))
    is_gz = F.coalesce(F.substring("raw", 1, 2) == F.lit(GZIP_MAGIC), F.lit(False))
    df = df.select("*", is_gz.alias("is_gz"))
    unzipped = F.when(F.col("is_gz"), gunzip(F.when(F.col("is_gz"), F.col("raw"))))
    plain = F.coalesce(utf8_text(F.col("raw")), F.decode(F.col("raw"), "ISO-8859-1"))
    text = F.when(F.col("raw").isNull(), F.lit(None)).when(F.col("is_gz"), utf8_text(unzipped)).otherwise(plain)
    df = df.select("record_id", "data", text.alias("text"))
    v = J.parse(F.col("text"))
    kind = (F.when(F.col("text").isNull(), F.lit(None))
            .when(J.is_object(v), "object").when(v.isNotNull(), "json").otherwise("wrapped"))
    df = df.select("*", kind.alias("kind"), v.alias("v"))
    stamp = F.parse_json(F.lit(json.dumps(iso_text(as_of))))
    output = (F.when(F.col("kind") == "object",
                     F.to_json(F.map_concat(F.map_filter(F.try_variant_get("v", "$", "map<string,variant>"), lambda k, _: k != "processed_at"),
                                            F.create_map(F.lit("processed_at"), stamp))))
              .when(F.col("kind") == "json", F.to_json("v"))
              .when(F.col("kind") == "wrapped", F.to_json(F.struct(F.col("text").alias("raw_data")))))
    return df.select("record_id",
                     F.when(F.col("text").isNull(), "ProcessingFailed").otherwise("Ok").alias("result"),
                     "kind", "text", output.alias("output"), "data")
