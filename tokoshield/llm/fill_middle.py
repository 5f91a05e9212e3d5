"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into units, each a word with the white space before it. Two cuts, drawn
from a hash of the document's id, divide the units into prefix, middle and suffix. The
middle is moved to the end, behind a mark, and a model that reads on from there learns
to write what stood between the other two.

``regexp_count`` gives the number of units. The cuts then become counts in a pattern of
the row's own: a group of ``a`` units, a group of ``b - a`` units and the rest. One match
finds all three parts, and its replacement puts them in their new order. The groups are
possessive: each unit is matched once, without going back, so that long texts need no
more stack than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: For each form, where the parts of a text go, and how they are found again.
FORMS = {"psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\z", "$1$3$2"),
         "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\z", "$2$3$1")}


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 for each id. A null id draws as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n, form, prefix_chars, middle_chars, output) for every document.

    ``percent`` % of the texts are rearranged, and of those ``suffix_first`` % begin with
    the suffix (form ``spm``), the others with the prefix (``psm``). The rest stay as they
    are (``plain``), and so do empty texts and texts that hold a mark already; a null text
    is an empty one. ``n`` counts units; lengths are in characters, and null for plain
    texts. ``restored`` gives the text back. Other columns are not read."""
    h1, h2, h3, h4 = draws("id", seed)
    text, n = F.col("text"), F.col("n")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (h3 % 100 >= percent), "plain")
            .when(h4 % 100 < suffix_first, "spm").otherwise("psm"))
    rows = (documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long")).withColumn("form", form)
            .withColumns({"a": F.least(h1 % (n + 1), h2 % (n + 1)), "b": F.greatest(h1 % (n + 1), h2 % (n + 1))}))
    pattern = F.concat(F.lit(rf"(?s)\A((?:{UNIT}){{"), F.col("a"), F.lit(rf"}}+)((?:{UNIT}){{"), F.col("b") - F.col("a"), F.lit(r"}+)(.*)\z"))
    output = text
    for name, (order, *_) in FORMS.items():
        output = F.when(F.col("form") == name, F.regexp_replace("text", pattern, F.lit(order))).otherwise(output)
    # No part holds a mark, so the marks in the output tell the parts' lengths.
    at = {mark: F.instr("output", mark) for mark in MARKS}
    moved = F.col("form") != "plain"
    prefix_end = F.when(F.col("form") == "psm", at[SUFFIX]).otherwise(at[MIDDLE])
    return rows.withColumn("output", output).select(
        F.col("id").alias(id_col), "n", "form",
        F.when(moved, prefix_end - at[PREFIX] - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(moved, F.length("output") - at[MIDDLE] - len(MIDDLE) + 1).cast("long").alias("middle_chars"), "output")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    text = output
    for name, (_, parts, order) in FORMS.items():
        text = F.when(form == name, F.regexp_replace(output, parts, order)).otherwise(text)
    return text
