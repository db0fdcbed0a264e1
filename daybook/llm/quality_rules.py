"""Quality rules for documents as a ledger of failure bits.

Each rule is evaluated once per document.  The ledger keeps the measurements and
one bit per failed rule; a policy is a named, versioned set of rules, so applying
another policy, or asking what a rule alone removes, reads only the ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import read_documents, texts_of

WINDOW = 8  # words in a repeated window

#: Bit k of ``failures`` is set when rule k fails; new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 40 * n_words",
    "huge": "n_words > 1000000",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "duplicate_lines", "short_words"),
}
CURRENT = "v1"


def mask_of(policy: str) -> int:
    """The bits of a policy's rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        """Positions of equal windows lie side by side once sorted by hash."""
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            before, after = (lambda p, k: F.get(s, k - 1)["h"] == p["h"]), (lambda p, k: F.get(s, k + 1)["h"] == p["h"])
            return F.filter(s, lambda p, k: F.coalesce(before(p, k), F.lit(False)) | F.coalesce(after(p, k), F.lit(False)))

        places = F.array_sort(F.transform(_let(order, again), lambda p: p["i"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
            lambda a: a["n"],
        )

    def of(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, 0).otherwise(
            _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        )

    return _let(words, of)


def _assess(rows: DataFrame, *keep: str) -> DataFrame:
    """The kept columns of ``rows`` with the measurements of ``text`` and the failure bits."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = rows.select(
        *keep,
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("again"))).alias("words"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
    ).select(
        *keep,
        F.col("words.n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.own")).cast("long").alias("n_dup_lines"),
        F.col("words.again").cast("long").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failures``, a bit per failed rule.

    Words are runs of characters other than white space.  A null text counts as
    empty; repeated rows give repeated results; other columns are ignored.
    """
    return _assess(texts_of(docs, id_col, text_col), "doc_id")


def kept_by(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that no other rule of it removes.

    Documents are first counted by failure bits, so the rest works on a few rows.
    An empty ledger gives each rule zeros.
    """
    mask = mask_of(policy)
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    order = list(RULES)
    totals = []
    for rule in POLICIES[policy]:
        bit = F.lit(1 << order.index(rule)).cast("long")
        totals.append(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n"))), F.lit(0)).alias(f"{rule}_all"))
        totals.append(F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias(f"{rule}_alone"))
    each = [
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_all").alias("failed"), F.col(f"{rule}_alone").alias("failed_alone"))
        for rule in POLICIES[policy]
    ]
    return counts.agg(*totals).select(F.inline(F.array(*each)))


def good_documents(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``docs`` that pass a policy and the base rules, with all their columns.

    A null text counts as empty, so its row goes.
    """
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    return _assess(rows, "row").where(kept_by("base") & kept_by(policy)).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of the whole ``documents`` table with the current policy's verdict."""
    return ledger(read_documents(spark, base_dir)).select(
        "*", (~kept_by("base")).alias("base_failed"), (kept_by("base") & kept_by(CURRENT)).alias("kept")
    )
