"""Quality rules for text, compiled from a table of thresholds into one projection.

Every measure and every rule is a built-in column expression: no user functions,
no shuffle, and one pass over the texts.  A word is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.tables import read

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Marks around words, which don't count when a word is looked up.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‹›“”„‘’‚…–—·"

# Very frequent short words of prose, by language code.
STOP_WORDS = {
    "en": "the of and to in is that it for on with as was are be by this an at or from",
    "fr": "le la les de des du et un une en que qui dans pour par sur pas est au avec",
    "de": "der die das und ein eine den von zu mit ist auf nicht des im dem sich für",
    "es": "el los las y se una del por con para como más o su al lo es no",
    "it": "il di che è e gli della per non sono con si da anche nel i alla ha",
    "pt": "os não uma com do da em as ao mais foi são à dos",
    "nl": "het een van dat niet te op zijn er aan met voor ook maar",
    "sv": "och att det som på är av för inte till den jag ett om har",
    "pl": "w i na nie się z jest to że do o jak ale po",
}
ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words.split()})


@dataclass(frozen=True)
class Rule:
    """A text passes if ``least <= measure <= most``, or if the measure is null as it doesn't apply."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Ratios are taken over words or lines; a text without words fails on its word count.
RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeats_itself", "100 * n_repeat_words / greatest(n_words, 1)", most=50),
    Rule("word_length", "word_chars / greatest(n_words, 1)", least=2, most=20),
    Rule("symbols", "n_symbols / greatest(n_words, 1)", most=0.1),
    Rule("stop_words", "n_stop_words / greatest(n_words, 1)", least=0.08),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", most=0.5),
)
BASE_RULES = ("too_short", "repeats_itself")


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures to ``docs``; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least
    twice in the text.  Windows are sorted with their places, so equal ones are
    neighbours: the work grows with the text's length, not with its square.
    ``n_stop_words`` counts words whatever their case and the punctuation around them.  It is
    null where a column ``lang`` names a language whose stop words aren't known.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.coalesce(F.col("lang").cast("string").isin(*STOP_WORDS), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    first = docs.withColumns({
        "_words": words, "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")})
    many = F.greatest(F.size("_words") - 2, F.lit(0))
    places = F.slice(F.sequence(F.lit(0), F.size("_words")), F.lit(1), many)
    second = first.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.when(known, F.size(F.filter(
            "_words", lambda w: F.trim(F.lower(w), F.lit(MARKS)).isin(ALL_STOP_WORDS))).cast("long")),
        "_windows": F.sort_array(F.arrays_zip(
            *(F.slice("_words", F.lit(k), many).alias(f"w{k}") for k in (1, 2, 3)), places.alias("at")))})
    pairs = F.greatest(F.size("_windows") - 1, F.lit(0))

    def covered(a: Column, b: Column) -> Column:
        same = reduce(Column.__and__, (a[k] == b[k] for k in ("w1", "w2", "w3")))
        return F.when(same, F.array(*(x["at"] + k for x in (a, b) for k in range(3))))

    repeated = F.zip_with(F.slice("_windows", F.lit(1), pairs), F.slice("_windows", F.lit(2), pairs), covered)
    return (second.withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(F.array_compact(repeated)))).cast("long"))
            .drop("_words", "_lines", "_windows"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a table of rules."""
    bounds = [F.expr(r.measure) >= r.least for r in rules if r.least is not None]
    bounds += [F.expr(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(Column.__and__, (F.coalesce(b, F.lit(True)) for b in bounds), F.lit(True))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``."""
    base = tuple(r for r in rules if r.name in BASE_RULES)
    return measured(docs).withColumn("base_failed", ~passes(base)).withColumn("kept", passes(rules))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure and judge every document."""
    return judge(read(spark, tables_dir, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass every rule, with their own columns unchanged."""
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text",
                      *(["lang"] if "lang" in docs.columns else []))
    # The row number keeps the optimiser from moving the filter below the measures, which would
    # work each of them out again for every rule that uses it.
    return judge(own).withColumn("row", F.monotonically_increasing_id()).where("kept AND row >= 0").select("doc.*")
