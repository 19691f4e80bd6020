"""Reading raw search-response bodies returned by a document index.

Bodies are parsed on the JVM into Spark's ``VARIANT`` type, which keeps every
JSON value with its own type; no Python runs per row.  A body *parses* when,
after removing surrounding JSON white space, it is one valid JSON object; it
is *ok* when it parses and ``hits.hits`` is an array.  Cut-off text, error
pages and null bodies simply do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters JSON treats as white space around a document.
JSON_WHITE_SPACE = " \t\n\r"


def parse_json_strict(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON value (surrounding white space allowed), else null.

    Spark's parser stops after the first value and ignores what follows.
    Parsing the text inside ``[`` and ``]`` instead makes any trailing text an
    error (or a second element), so only a text holding exactly one value
    gives a one-element array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))

    def only_value(w: Column) -> Column:
        return F.when(F.size(F.try_variant_get(w, "$", "array<variant>")) == 1, F.try_variant_get(w, "$[0]", "variant"))

    # The lambda binds the parsed text, so the text is parsed once however often it is used.
    return F.element_at(F.transform(F.array(wrapped), only_value), 1)


def parse_body(body: Column) -> Column:
    """The body as a VARIANT when it is one JSON object, else null.

    Checking that the text opens with ``{`` avoids walking the whole
    document to learn its type.
    """
    trimmed = F.trim(body, F.lit(JSON_WHITE_SPACE))
    return F.when(trimmed.startswith("{"), parse_json_strict(trimmed))


def variant_kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID.

    This builds the value's type text, so use it on scalars; :func:`as_object`
    and :func:`as_array` test containers without walking them.
    """
    # The type text is e.g. STRING, DECIMAL(2,1), ARRAY<STRING> or OBJECT<a: BIGINT>; keep its first word.
    return F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)


def as_object(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, path, "map<string,variant>")


def as_array(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, path, "array<variant>")


def hits_array(doc: Column) -> Column:
    """``hits.hits`` as an array of VARIANT when it is an array, else null."""
    return as_array(doc, "$.hits.hits")


def hit_count(df: DataFrame, body_column: str = "body") -> Column:
    """Number of returned hits for ok bodies, else null (``hits.total`` is not used)."""
    hits = hits_array(parse_body(F.col(body_column)))
    return F.when(hits.isNotNull(), F.size(hits))


def explode_hits(df: DataFrame, id_column: str = "response_id", body_column: str = "body") -> DataFrame:
    """One row per element of ``hits.hits`` of each ok body, with its 0-based position.

    Columns: the response id, ``hit_pos``, ``hit_index``, ``doc_id`` (the
    ``_id`` as text), ``score`` and ``hit`` (the whole element as VARIANT).
    """
    parsed = df.select(F.col(id_column), hits_array(parse_body(F.col(body_column))).alias("_hits"))
    # The outer form keeps Catalyst from inferring a filter on the hit array and
    # pushing it below the parse, which would parse every body twice.
    exploded = parsed.select(F.col(id_column), F.posexplode_outer("_hits").alias("hit_pos", "hit")).where(
        F.col("hit_pos").isNotNull()
    )
    hit = F.col("hit")
    return exploded.select(
        F.col(id_column),
        F.col("hit_pos").cast("int").alias("hit_pos"),
        F.try_variant_get(hit, "$._index", "string").alias("hit_index"),
        F.try_variant_get(hit, "$._id", "string").alias("doc_id"),
        F.try_variant_get(hit, "$._score", "double").alias("score"),
        hit,
    )


def source_field(hit: Column, name: str, type_: str) -> Column:
    """A field of a hit's ``_source``, cast to ``type_``; null when absent."""
    return F.try_variant_get(hit, f"$._source.{name}", type_)


def response_summary(df: DataFrame, id_column: str = "response_id", body_column: str = "body") -> DataFrame:
    """Per response: outcome, returned hits, reported total and whether it is exact.

    ``outcome`` is ``empty`` (null body), ``unparseable``, ``error`` (a
    top-level ``error`` key), ``ok`` or ``other``.  ``total_hits`` reads
    ``hits.total`` as a number or as ``{value, relation}``.
    """
    # Generated rows keep Catalyst from merging the steps, which would parse a body once for each use.
    parsed = F.inline_outer(F.array(F.struct(parse_body(F.col(body_column)).alias("_doc"))))
    df = df.select(F.col(id_column), F.col(body_column), parsed)
    doc = F.col("_doc")
    hits = hits_array(doc)
    total = F.try_variant_get(doc, "$.hits.total", "variant")
    total_kind = variant_kind(total)
    relation = F.try_variant_get(doc, "$.hits.total.relation", "string")
    has_error = F.try_variant_get(doc, "$.error", "variant").isNotNull()
    outcome = (
        F.when(F.col(body_column).isNull(), F.lit("empty"))
        .when(doc.isNull(), F.lit("unparseable"))
        .when(has_error, F.lit("error"))
        .when(hits.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("other"))
    )
    total_hits = (
        F.when(total_kind.isin("BIGINT", "DECIMAL", "DOUBLE"), F.try_variant_get(total, "$", "bigint"))
        .when(total_kind == "OBJECT", F.try_variant_get(total, "$.value", "bigint"))
    )
    exact = (
        F.when(total_kind.isin("BIGINT", "DECIMAL", "DOUBLE"), F.lit(True))
        .when(relation == "gte", F.lit(False))
        .when(relation == "eq", F.lit(True))
    )
    return df.select(
        F.col(id_column),
        outcome.alias("outcome"),
        F.when(hits.isNotNull(), F.size(hits)).alias("n_hits"),
        total_hits.alias("total_hits"),
        exact.alias("total_is_exact"),
        F.try_variant_get(doc, "$.timed_out", "boolean").alias("timed_out"),
    )
