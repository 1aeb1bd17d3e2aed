"""Document quality rules as a bitmask ledger, versioned policies over it and their ablations.

Every rule is evaluated once. A document's ledger row keeps the measurements
and one failure bit per rule, so a policy, which is a set of rules, is one
bitwise AND and a changed policy needs no second look at the texts. Everything
is built from SQL functions: there is no Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rule name and the condition under which a document fails it. The position is the rule's bit in the ledger,
# so new rules go to the end and old ones stay.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "many_exclamations": "10 * n_exclamations > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_windows")
# Policy version and the rules that reject a document under it.
POLICIES = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}


def _count_of(text: Column, characters: str) -> Column:
    """Occurrences of single-byte characters."""
    without = reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)
    return (F.octet_length(text) - F.octet_length(without)).cast("long")


def _windows(measured: DataFrame) -> DataFrame:
    """``windows``: a hash of every window of eight words, from hashes of two, then four words."""
    for name, span in (("pairs", 1), ("fours", 2), ("windows", 4)):
        source = {"pairs": "hashes", "fours": "pairs", "windows": "fours"}[name]
        later = F.slice(source, span + 1, F.greatest(F.size(source) - span, F.lit(0)))
        earlier = F.slice(source, 1, F.greatest(F.size(source) - span, F.lit(0)))
        measured = measured.withColumn(name, F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b))).drop(source)
    return measured


def _repeated_words(measured: DataFrame) -> DataFrame:
    """``n_repeat_words``: words inside windows that occur twice or more.

    Only texts in which some window repeats are sorted. A sorted item is one
    number, the window's hash above its position, which sorts fast; equal
    neighbours are confirmed by the whole hash.
    """
    bits = F.length(F.bin(F.size("windows").cast("long")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    measured = measured.withColumn("bits", bits)
    packed = F.transform("windows", lambda value, i: F.call_function("shiftleft", value, F.col("bits")).bitwiseOR(
        i.cast("long")))
    measured = measured.withColumn("sorted", F.when(repeats, F.sort_array(packed)))

    def place(item: Column) -> Column:
        return item.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")

    def same(item: Column, other: Column) -> Column:
        near = F.call_function("shiftright", item.bitwiseXOR(other), F.col("bits")) == 0
        return F.when(near, F.get("windows", place(item)) == F.get("windows", place(other))).otherwise(F.lit(False))

    places = F.sort_array(F.transform(
        F.filter("sorted", lambda item, i: same(item, F.get("sorted", i + 1)) | same(item, F.get("sorted", i - 1))),
        place))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        places, start,
        lambda state, at: F.struct((state["covered"] + F.least(F.lit(WINDOW), at - state["last"])).alias("covered"),
                                   at.alias("last")),
        lambda state: state["covered"].cast("long"))
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "windows", "sorted", "bits")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every whole text, one row per row of ``docs``.

    n_words, word_chars (code points in words), n_symbols, n_exclamations,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line)
    and n_repeat_words (words in windows of eight words that occur twice or
    more in the text). A null text measures like an empty one: all zero.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    measured = docs.select("doc_id", words.alias("words"), lines.alias("lines"),
                           _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, "!").alias("n_exclamations"))
    measured = measured.select(
        "doc_id", "n_symbols", "n_exclamations", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    return _repeated_words(_windows(measured))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements and ``failures``: bit k is set where the document fails the k-th rule of RULES."""
    bits = [F.when(F.expr(condition), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long"))
            for k, condition in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def rule_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: ``rule``, ``failed`` documents, and those ``only_by`` this rule (kept without it)."""
    mask = rule_mask(POLICIES[policy])
    hit = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    counts = [F.struct(F.lit(name).alias("rule"),
                       F.count_if(hit.bitwiseAND(F.lit(rule_mask((name,))).cast("long")) != 0).alias("failed"),
                       F.count_if(hit == rule_mask((name,))).alias("only_by")) for name in POLICIES[policy]]
    return ledger_rows.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, one row per row of ``docs`` (``doc_id``, ``text``).

    ``kept`` is false where a base rule or a rule of the policy fails. Null and
    empty texts fail for want of words. Repeated rows are judged alike; other
    columns are not read; an empty table gives no rows.
    """
    return (ledger(docs).withColumn("base_failed", ~passes("base"))
            .withColumn("kept", ~F.col("base_failed") & passes(policy)))


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns."""
    # The text is judged in the row's own pass: no join back on an id that may repeat or be null.
    judged = judge(docs.select(F.struct("*").alias("doc_id"), F.col("text")), policy)
    # The row number keeps Spark from moving the filter below the measurements, which would repeat them in it.
    numbered = judged.withColumn("row", F.monotonically_increasing_id())
    return numbered.where("kept AND row >= 0").select("doc_id.*")
