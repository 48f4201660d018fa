"""Line-first cleaning: judge every line, remove those that fail, then reject texts that lost too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return separate words.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: Words in a sequence that counts as repeated when it is found again.
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

#: Phrases of page furniture; a short line that holds one is not text.
BOILERPLATE = (
    r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|sign (in|up)|log ?in"
    r"|subscribe|newsletter|read more|click here|back to top|lorem ipsum)\b"
)
BOILERPLATE_CHARS = 100
#: Marks between the entries of a menu.
MENU_MARK = r"[|»›•·]"
#: A line without any of these passes the punctuation and navigation rules unread.
ANY_MARK = r"[#*$%&<>|»›•·]|[!?]{2}"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """True for a line with words that is no running text.

    * punctuation: a third of its words or more carry a symbol or a doubled
      exclamation or question mark;
    * navigation: one menu mark or more for every four words;
    * boilerplate: up to 100 characters and a phrase of page furniture.
    """
    n = F.regexp_count(line, F.lit(WORD + "+"))
    noisy = F.regexp_count(line, F.lit(r"[#*$%&<>]+|[!?]{2,}"))
    menu = F.regexp_count(line, F.lit(MENU_MARK))
    marked = line.rlike(ANY_MARK) & ((3 * noisy >= n) | ((menu > 0) & (4 * menu >= n)))
    return marked | ((F.length(line) <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))


def _joined_hashes(hashes: Column, step: int) -> Column:
    """Hash of each sequence with the one ``step`` places on; those cut off by the end differ from all whole ones."""
    return F.zip_with(
        hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b)
    )


def clean_lines(
    docs: DataFrame, text_col: str = "text", max_lost: float = 0.5, min_words: int = 20,
    max_repeated: int = 30,
) -> DataFrame:
    """Clean each text line by line and decide whether to keep it.

    Adds ``clean_text`` (the lines that pass, in order), ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words inside a
    eight-word sequence found twice or more in the text), ``base_failed``
    (under ``min_words`` words, or over ``max_repeated`` percent repeated) and
    ``kept`` (not ``base_failed``, and at most ``max_lost`` of the letters were
    on removed lines). Input columns of these names are replaced. A null text
    counts as empty, and an empty text fails. All of it is computed within the
    row, so no rows move.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    split = docs.withColumns({
        "_words": words_of(text),
        "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
    })
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "clean_text": F.array_join(F.filter("_lines", lambda x: ~line_fails(x)), "\n"),
        "_pairs": _joined_hashes(F.col("_words"), 1),
    }).drop("_lines", "_words")
    fours = counted.withColumn("_fours", _joined_hashes(F.col("_pairs"), 2)).drop("_pairs")
    # Few texts repeat four words; only they can repeat eight and need the places.
    placed = fours.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_fours")) < F.size("_fours"),
            F.sort_array(
                F.transform(_joined_hashes(F.col("_fours"), 4), lambda h, i: F.struct(h.alias("h"), i.alias("i")))
            ),
        ),
    ).drop("_fours")

    def repeated(s: Column, k: Column) -> Column:
        before = (k > 0) & (F.get("_sorted", k - 1)["h"] == s["h"])
        return before | F.coalesce(F.get("_sorted", k + 1)["h"] == s["h"], F.lit(False))

    found = placed.withColumn(
        "_starts", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda s: s["i"]))
    ).drop("_sorted")
    covered = F.aggregate(
        F.transform(
            "_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW)))
        ),
        F.lit(0),
        lambda a, x: a + x,
    )
    measured = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")
    left = F.length(F.regexp_replace("clean_text", GAP, ""))
    return measured.withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")),
    ).withColumn("kept", ~F.col("base_failed") & (left >= (1 - max_lost) * F.col("word_chars")))
