"""Host-level quality rules over documents.

Each document is measured on its own (word count, symbols, repeated lines,
repeated five-word passages). Failures are then counted per host, and each
host's failure rate is shrunk towards the corpus rate with a beta prior fitted
to the hosts themselves, so that a host with few documents is not judged by
one bad page. Documents of hosts whose shrunk rate is too high are rejected
along with those that fail on their own.

Everything is built-in column functions; the only shuffle carries one partial
count per host and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import let, spare_name, stored

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs at least twice."""

    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            def twice(pair: Column, i: Column) -> Column:
                before, after = F.get(pairs, i - 1)["h"], F.get(pairs, i + 1)["h"]
                return F.coalesce(pair["h"] == before, F.lit(False)) | F.coalesce(pair["h"] == after, F.lit(False))

            return F.sort_array(F.transform(F.filter(pairs, twice), lambda pair: pair["i"]))

        def span(at: Column) -> Column:
            widths = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
            return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

        distinct = F.size(F.array_distinct(windows))
        return F.when(distinct == F.size(windows), F.lit(0)).otherwise(let(let(keyed, starts), span))

    def counted(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - WINDOW)
        windows = F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
        return F.when(F.size(w) < WINDOW, F.lit(0)).otherwise(let(windows, covered))

    return let(words, counted).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures and ``base_failed``; a null text counts as empty.

    Columns of ``docs`` that carry one of these names are replaced.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    measured = {
        "n_words": let(words_of(whole), F.size).cast("long"),
        "word_chars": F.length(F.translate(whole, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words_of(whole)),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return docs.withColumns(measured).withColumn("base_failed", failed)


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted beta prior.

    The prior's mean is the corpus failure rate; its strength comes from the
    spread of the hosts' rates beyond what chance gives (method of moments).
    Documents without a host form no host.
    """
    hosts = stored(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("host_docs"), F.count_if("base_failed").alias("host_failures")),
        "host-failures",
    )
    total = hosts.agg(F.sum("host_docs"), F.sum("host_failures"), F.count("*")).first()
    n, failures, k = (total[0] or 0), (total[1] or 0), total[2]
    mean = min(max(failures / n, 1e-6), 1 - 1e-6) if n else 0.5
    rate = F.col("host_failures") / F.col("host_docs")
    spread = hosts.agg(F.sum(F.col("host_docs") * (rate - mean) ** 2)).first()[0] or 0.0
    excess = (spread - mean * (1 - mean) * (k - 1)) / n if n else 0.0
    strength = min(max(mean * (1 - mean) / excess - 1, 1.0), 1e6) if excess > 0 else 1e6
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_failure_rate", shrunk)


def judge(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every row of ``docs`` with its measures, its host's shrunk failure rate and ``kept``.

    A document is kept when it passes on its own and its host's rate is at most
    ``max_rate``; one without a host is judged on its own. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    measured = stored(measure(docs), "measured")
    key = spare_name(measured, "host_key")
    rates = host_rates(measured, host).select(F.col("host").alias(key), F.col("host_failure_rate").alias(f"{key}_rate"))
    joined = measured.join(rates, measured[host] == rates[key], "left")
    verdict = ~F.col("base_failed") & (F.coalesce(F.col(f"{key}_rate"), F.lit(0.0)) <= max_rate)
    return joined.withColumn("kept", verdict).withColumn("host_failure_rate", F.col(f"{key}_rate")).drop(key, f"{key}_rate")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(docs.select(F.struct(*docs.columns).alias("document"), F.col("text"), F.col("source"))).where("kept").select("document.*")
