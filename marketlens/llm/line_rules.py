"""Line-first text cleaning: judge every line, then reject documents that lose too much.

Each line is checked for three faults: punctuation (no sentence mark at all, or more
marks and symbols than prose has), navigation (menu separators or a bare menu label)
and boilerplate (site notices). Lines that a sentence runs through, as in text wrapped at
a fixed width, are judged as one. Failing lines are removed, and a document is rejected
when the remaining lines hold too little of its text. Two document-level statistics,
very short texts and texts that repeat their own passages, reject on their own.

Everything is a column expression over one row, so the operator never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import SPACE_CHARS, text_of, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
WORD_CHAR = r"[^\x20\x09-\x0D]"

#: Marks that end a sentence, in any position of the line.
SENTENCE_MARKS = "[.!?…。！？؟।]"
#: The end of a line that ends a sentence, with closing quotes and brackets.
SENTENCE_END = SENTENCE_MARKS + r"""["'”’»)\]]*[\x20\x09-\x0D]*$"""
#: Symbols, exclamation marks and menu separators, of which prose has few.
LOUD_MARKS = r"[#*$%&|<>~=_^!\\›»•·]"
#: Lines that hold nothing but one of these labels are navigation.
MENU_LABELS = (
    "home", "menu", "search", "login", "log in", "sign in", "sign up", "register", "next", "previous",
    "back", "back to top", "skip to content", "read more", "share", "contact", "contact us", "about", "about us",
)
#: Short lines with one of these phrases are notices of the site, not part of its text.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "uses cookies",
    "accept cookies", "enable javascript", "subscribe to our newsletter", "click here to", "powered by",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules. ``min_wrap`` and ``max_wrap`` bound the widths at which text is wrapped."""

    min_loud_marks: int = 3
    max_loud_share: float = 0.04
    min_wrap: int = 30
    max_wrap: int = 200
    max_boilerplate_chars: int = 200
    min_kept_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


def _loud(line: Column, share: float, rules: LineRules) -> Column:
    chars = F.char_length(line)
    marks = chars - F.char_length(F.regexp_replace(line, LOUD_MARKS, ""))
    return (marks >= rules.min_loud_marks) & (marks > share * chars)


def _label(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(SPACE_CHARS)))


def runs_on(line: Column, following: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a sentence runs from a line into the ``following`` one.

    It does where the following line starts with a small letter, or where its first word had no room
    in the line. Blank lines, menu labels and lines with far too many loud marks stand by themselves.
    """
    alone = lambda x: ~x.rlike(WORD_CHAR) | _label(x).isin(*MENU_LABELS) | _loud(x, 2 * rules.max_loud_share, rules)
    needed = F.char_length(line) + 1 + F.char_length(F.substring_index(F.btrim(following, F.lit(SPACE_CHARS)), " ", 1))
    wrapped = (needed > F.char_length(following)) & (needed >= rules.min_wrap) & (F.char_length(line) <= rules.max_wrap)
    goes_on = following.rlike(r"^[\x20\x09-\x0D]*\p{Ll}") | wrapped
    return following.isNotNull() & ~line.rlike(SENTENCE_END) & goes_on & ~alone(line) & ~alone(following)


def joined_lines(lines: str, rules: LineRules = LineRules()) -> Column:
    """The lines of an array column, with those that a sentence runs through as one element."""
    # No line holds a line feed and no blank line is joined, so two line feeds mark the ends without doubt.
    ended = F.transform(lines, lambda line, i: F.concat(
        line, F.when(i + 1 == F.size(lines), "").when(runs_on(line, F.get(lines, i + 1), rules), "\n").otherwise("\n\n")))
    return F.split(F.array_join(ended, ""), "\n\n")


def line_passes(line: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a line, or several that belong together, passes the punctuation, navigation and boilerplate rules.

    Blank lines pass. Cheap tests come first, so most lines are scanned once for a sentence mark and once
    for loud marks.
    """
    label = F.translate(_label(line), "\n", " ")
    notice = (F.char_length(line) <= rules.max_boilerplate_chars) & (label.isin(*MENU_LABELS) | label.rlike("|".join(BOILERPLATE)))
    return (line.rlike(SENTENCE_MARKS) & ~_loud(line, rules.max_loud_share, rules) & ~notice) | ~line.rlike(WORD_CHAR)


def line_quality(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with a struct column ``quality`` added.

    Fields: ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words inside an eight-word window that occurs at least twice in the
    text); ``base_failed`` (too short or too repetitive); ``clean_text`` (the lines that
    pass, joined); ``kept_share`` (share of the characters that the passing lines hold); ``kept``.

    A null text counts as empty: it has no words and is rejected. Repeated rows and null
    keys are judged like any other row; an empty table gives an empty table. All other
    columns pass through, a column named ``quality`` is replaced.
    """
    t = "`__text`"
    out = docs.withColumn("__text", text_of(F.col(f"`{text}`")))
    out = out.withColumn("__words", words_of(F.col(t))).withColumn("__lines", F.split(F.col(t), "\n"))
    out = out.withColumn("__hashes", F.transform("__words", lambda word: F.xxhash64(word)))
    windows = F.transform(F.sequence(F.lit(0), F.size("__words") - WINDOW),
                          lambda i: F.xxhash64(*[F.get("__hashes", i + k) for k in range(WINDOW)]))
    out = out.withColumn("__windows", F.when(F.size("__words") > WINDOW, windows))
    # Most texts repeat no window; only the others are sorted to find which.
    ranked = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("__ranked", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), ranked))
    beside = lambda j: F.get("__ranked", j)["h"]
    repeated = F.filter("__ranked", lambda x, j: F.coalesce(x["h"] == beside(j - 1), F.lit(False))
                        | F.coalesce(x["h"] == beside(j + 1), F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")),
        lambda a: a["n"])
    filled = F.filter("__lines", lambda line: line.rlike(WORD_CHAR))
    out = out.withColumn("__filled", filled)
    out = out.withColumn("__joined", joined_lines("__lines", rules))
    out = out.withColumn("__clean", F.array_join(F.filter("__joined", lambda line: line_passes(line, rules)), "\n"))
    out = out.withColumns({
        "__n": F.size("__words").cast("long"),
        "__repeat": F.coalesce(covered, F.lit(0)).cast("long"),
        "__share": F.char_length("__clean") / F.greatest(F.char_length(t), F.lit(1)),
    })
    failed = (F.col("__n") < rules.min_words) | (100 * F.col("__repeat") > rules.max_repeat_percent * F.col("__n"))
    # The partition id, always at least 0, keeps Spark from copying all of the rules into a filter on the verdict.
    kept = ~failed & (F.col("__share") >= rules.min_kept_share) & (F.spark_partition_id() >= 0)
    quality = F.struct(
        F.col("__n").alias("n_words"),
        F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        (F.char_length(t) - F.char_length(F.translate(F.col(t), SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("__filled") - F.size(F.array_distinct("__filled"))).cast("long").alias("n_dup_lines"),
        F.col("__repeat").alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.col("__clean").alias("clean_text"),
        F.col("__share").alias("kept_share"),
        kept.alias("kept"),
    )
    return out.withColumn("quality", quality).drop(
        "__text", "__words", "__lines", "__windows", "__ranked", "__filled", "__joined", "__clean", "__hashes", "__n", "__repeat", "__share")
