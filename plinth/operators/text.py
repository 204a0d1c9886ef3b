"""Token and word encodings for sequence inputs.

Vocabularies are distributed distinct aggregates with one row per token; rows are encoded by
exploding with positions, joining the vocabulary and regrouping per row in position order,
so no vocabulary is broadcast and no row's tokens leave their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.rows import row_index


def _encode(df: DataFrame, id_col: str, tokens: str, vocab: DataFrame, out: str, unknown: int) -> DataFrame:
    """Replace each token of the array ``tokens`` by its vocabulary code, keeping order; empty arrays stay empty."""
    exploded = df.select(id_col, F.posexplode_outer(tokens).alias("_pos", "_tok"))
    coded = exploded.join(vocab.withColumnRenamed("token", "_tok"), "_tok", "left").select(
        id_col, "_pos", F.when(F.col("_pos").isNotNull(), F.coalesce(F.col("code"), F.lit(unknown))).alias("_code"))
    grouped = coded.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_code")))).alias("_s"))
    return df.join(grouped.select(id_col, F.transform("_s", lambda s: s["_code"]).alias(out)), id_col, "left")


def encode_tokens(fit: DataFrame, df: DataFrame, id_col: str, tokens: str, out: str | None = None,
                  unknown: int = -1) -> DataFrame:
    """Token arrays to 0-based indices in the sorted vocabulary of ``fit``'s tokens; unseen tokens get ``unknown``."""
    distinct = fit.select(F.explode(tokens).alias("token")).where(F.col("token").isNotNull()).distinct()
    vocab = row_index(distinct, [F.col("token")], name="code")
    return _encode(df, id_col, tokens, vocab, out or f"{tokens}_idx", unknown)


def word_tokens(text, breaks: str = r"[^\p{L}\p{N}]+") -> F.Column:
    """Lower-cased words of a text column, split at ``breaks`` (anything that is not a letter or digit)."""
    return F.filter(F.split(F.lower(text), breaks), lambda w: F.length(w) > 0)


def encode_words(fit: DataFrame, df: DataFrame, id_col: str, text: str, out: str | None = None,
                 breaks: str = r"[^\p{L}\p{N}]+") -> DataFrame:
    """Word ids by falling frequency in ``fit`` (1 = most frequent, ties by word), left-padded with 0.

    Every row is padded to the longest encoded row of ``df``; words unseen in ``fit`` get 0.
    """
    out = out or f"{text}_ids"
    words = fit.select(F.explode(word_tokens(F.col(text), breaks)).alias("token"))
    freq = words.groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
    vocab = row_index(freq, [F.desc("_n"), F.col("token")], name="_r").select(
        "token", (F.col("_r") + 1).alias("code"))
    enc = _encode(df.withColumn("_words", word_tokens(F.col(text), breaks)), id_col, "_words", vocab, "_ids", 0).drop("_words")
    longest = enc.agg(F.max(F.size("_ids")).alias("_L"))
    padded = enc.crossJoin(F.broadcast(longest)).withColumn(
        out, F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.greatest(F.col("_L") - F.size("_ids"), F.lit(0))),
                      F.col("_ids").cast("array<bigint>")))
    return padded.drop("_ids", "_L")


def render_prompts(df: DataFrame, templates: DataFrame, form: str, category: str, examples: DataFrame | None = None,
                   fields: list[str] | None = None, out: str = "prompt") -> DataFrame:
    """Fill a template chosen by (form, category) for every row.

    ``templates`` has ``(form, category, template)``; a null category matches any. The template
    text may hold ``{examples}`` (the category's examples, numbered ``1. ...`` in ``n`` order,
    from ``examples(category, n, text)``), ``{record}`` (the row's ``fields`` as JSON) and
    ``{<field>}`` for each listed field. Rows without a template get null.
    """
    fields = fields or [c for c in df.columns if c not in (form, category)]
    exact = templates.where(F.col("category").isNotNull())
    fallback = templates.where(F.col("category").isNull()).select(F.col("form").alias("_f2"), F.col("template").alias("_t2"))
    j = (df.join(exact.select(F.col("form").alias("_f1"), F.col("category").alias("_c1"), F.col("template").alias("_t1")),
                 (F.col(form) == F.col("_f1")) & (F.col(category) == F.col("_c1")), "left")
         .join(fallback, F.col(form) == F.col("_f2"), "left"))
    text = F.coalesce(F.col("_t1"), F.col("_t2"))
    if examples is not None:
        numbered = examples.groupBy(F.col("category").alias("_ec")).agg(
            F.sort_array(F.collect_list(F.struct("n", "text"))).alias("_ex"))
        j = j.join(numbered, F.col(category) == F.col("_ec"), "left")
        listing = F.array_join(F.transform(F.coalesce(F.col("_ex"), F.array()),
                                           lambda e, i: F.concat((i + 1).cast("string"), F.lit(". "), e["text"])), "\n")
        text = F.replace(text, F.lit("{examples}"), listing)
    text = F.replace(text, F.lit("{record}"), F.to_json(F.struct(*fields)))
    for f in fields:
        text = F.replace(text, F.lit("{" + f + "}"), F.coalesce(F.col(f).cast("string"), F.lit("")))
    return j.withColumn(out, text).select(*df.columns, out)
