"""From lines of text to kept words.

``WordRule`` bundles the cleaning steps.  ``words`` applies them to any
DataFrame with a text column and keeps the caller's other columns, so the
same rule serves text lines, whole documents and raw files.

The plan it produces is one narrow stage per input partition: ``Generate``
(explode of the token array) → ``Filter`` (length and digit tests) →
``BroadcastHashJoin`` (left anti, the stop list, when it is small) →
``Project``.  Filters sit
right above the explode, before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions.words import extract_tokens, fold_case, is_numeric, token_pattern


@dataclass(frozen=True)
class WordRule:
    """The cleaning steps of the word rule, each of which can be changed.

    delimiters: extra characters that split text (space, TAB, LF, CR always do).
    stop_words: DataFrame with column ``word``; tokens whose lower-case form
        equals an entry exactly are dropped.  ``None`` keeps every token.
    min_len: shortest kept token, in code points, measured before lower-casing.
    drop_numeric: drop tokens made only of Unicode decimal digits.
    lowercase: count the lower-case form (otherwise the token as written).
        The stop test always compares the lower-case form.
    """

    delimiters: tuple[str, ...] = ()
    stop_words: DataFrame | None = field(default=None, compare=False)
    min_len: int = 3
    drop_numeric: bool = True
    lowercase: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.min_len, bool) or not isinstance(self.min_len, int) or self.min_len < 0:
            raise ValueError(f"min_len must be a non-negative integer, got {self.min_len!r}")
        object.__setattr__(self, "delimiters", tuple(sorted(set("".join(self.delimiters)))))

    @property
    def pattern(self) -> str:
        return token_pattern(self.delimiters)


def split_tokens(df: DataFrame, rule: WordRule, text_col: str = "text",
                 keep: list[str] | None = None, at: str | None = None) -> DataFrame:
    """One row per token of ``text_col`` (column ``token``), before any test.

    With ``at``, a column of that name holds the token's place in the text, from 0.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != text_col]
    tokens = extract_tokens(text_col, rule.pattern)
    return df.select(*keep, F.explode(tokens).alias("token") if at is None else F.posexplode(tokens).alias(at, "token"))


def passes_shape_tests(rule: WordRule, token: str = "token") -> Column:
    """Length and digit tests of the rule, as one predicate."""
    cond = F.lit(True)
    if rule.min_len > 0:
        cond = cond & (F.length(token) >= rule.min_len)
    if rule.drop_numeric:
        cond = cond & ~is_numeric(token)
    return cond


def drop_stop_words(df: DataFrame, stop_words: DataFrame, on: str = "word") -> DataFrame:
    """Drop rows whose ``on`` value equals a stop entry: a left anti join.

    No broadcast hint is given: Spark broadcasts the stop list when its
    measured size is below ``spark.sql.autoBroadcastJoinThreshold`` (from
    file statistics at planning, and again from the actual size under
    adaptive execution) and joins a larger list by shuffle.
    """
    stop = stop_words.select(F.col("word").alias("_stop"))
    return df.join(stop, F.col(on) == F.col("_stop"), "left_anti")


def phrases(df: DataFrame, rule: WordRule, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Pairs of kept words that follow each other directly: ``first_word, second_word``.

    A dropped token between two words breaks the phrase; three kept words in a
    row give two phrases.  Tokens are paired before they are tested, so no
    step needs their positions and the text isn't shuffled.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != text_col]
    tokens = df.select(*keep, extract_tokens(text_col, rule.pattern).alias("_tokens"))
    following = F.slice("_tokens", 2, F.greatest(F.size("_tokens"), F.lit(0)))
    pairs = F.zip_with("_tokens", following, lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    found = tokens.select(*keep, F.inline(pairs)).where(F.col("second_word").isNotNull())
    for word in ("first_word", "second_word"):
        found = found.where(passes_shape_tests(rule, word)).withColumn("_key", fold_case(word))
        if rule.lowercase:
            found = found.withColumn(word, F.col("_key"))
        if rule.stop_words is not None:
            found = drop_stop_words(found, rule.stop_words, on="_key")
    return found.drop("_key")


def words(df: DataFrame, rule: WordRule, text_col: str = "text",
          keep: list[str] | None = None, at: str | None = None) -> DataFrame:
    """Kept words of ``text_col``: one row per kept token, column ``word``.

    Columns listed in ``keep`` (default: all but the text) are carried along;
    ``at`` names a column for the token's place among all tokens of the text.
    Null text yields no rows.
    """
    tokens = split_tokens(df, rule, text_col, keep, at).where(passes_shape_tests(rule))
    if rule.lowercase:
        tokens = tokens.withColumn("word", fold_case("token")).drop("token")
        stop_key = "word"
    else:
        tokens = tokens.withColumn("_stop_key", fold_case("token")).withColumnRenamed("token", "word")
        stop_key = "_stop_key"
    if rule.stop_words is not None:
        tokens = drop_stop_words(tokens, rule.stop_words, on=stop_key)
    return tokens.drop("_stop_key")
