"""Record linkage: finding the same thing under two spellings.

``edit_join`` finds all pairs of texts within a few edits of each other without comparing every two,
and ``one_to_one`` picks from such pairs so that nothing is linked twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import workspace

#: Words that name an edition, not a work.
EDITIONS = ("re-release", "reissue", "remastered", "restored", "extended", "uncut", "imax", "3d", "director's cut",
            "special edition", "anniversary edition")


def plain_title(title: Column, editions: Sequence[str] = EDITIONS) -> Column:
    """A title without what spellings differ in: case, accents, punctuation, articles and edition notes.

    Notes are text in closing brackets and the ``editions`` at the end. A title of nothing else stays as
    it is, in lower case.
    """
    letters = lambda c: F.trim(F.regexp_replace(c, r"[^\p{L}\p{N}]+", " "))
    lower = F.lower(F.trim(title))
    text = F.regexp_replace(F.translate(lower, "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ'’", "aaaaaaceeeeiiiinoooooouuuuyy"), "&", " and ")
    text = letters(F.regexp_replace(text, r"(?<=\S)\s*[(\[][^)\]]*[)\]]\s*$", ""))
    notes = "|".join(e.replace("'", "").replace("-", " ") for e in editions)
    text = F.regexp_replace(text, rf"(?<=\S)( the)?( ({notes}))+$", "")
    text = F.regexp_replace(F.regexp_replace(text, r"^(the|an|a) (?=\S)", ""), r"(?<=\S) (the|an|a)$", "")
    return F.when(text != "", text).otherwise(lower)


def edit_join(left: DataFrame, right: DataFrame, texts: tuple[str, str], equal: Sequence[tuple[str, str]] = (),
              letters_per_edit: int = 8) -> DataFrame:
    """Pairs of rows equal on ``equal`` whose texts differ by few edits, with their number as ``edits``.

    One edit is allowed for every full ``letters_per_edit`` letters of the longer text. A text with e
    edits at most, cut into e + 1 parts, keeps one part whole, at most e places away. So texts meet on
    such parts, and only those that share one are compared. Null texts never match. The sides may not
    share column names.
    """
    a, b = texts
    edits = lambda size: F.floor(size / F.lit(letters_per_edit - 1)).cast("int")  # most that any partner allows
    span = lambda first, last: F.sequence(first, last)

    def part(text: Column, size: Column, k: Column, shift: Column) -> Column:
        """Part ``k`` of a text of ``size`` letters, as a text holds it ``shift`` places further on."""
        parts = edits(size) + 1
        start, end = F.floor(k * size / parts).cast("int"), F.floor((k + 1) * size / parts).cast("int")
        inside = (start + shift >= 0) & (end + shift <= F.length(text))
        return F.when(inside, F.struct(size.alias("size"), k.alias("k"), F.substring(text, start + shift + 1, end - start).alias("part")))

    own = F.length(b)
    keyed = right.where(F.col(b).isNotNull()).withColumn("_part", F.explode(F.transform(
        span(F.lit(0), edits(own)), lambda k: part(F.col(b), own, k, F.lit(0)))))
    size, most = F.length(a), edits(F.length(a))
    probes = F.flatten(F.transform(span(F.greatest(size - most, F.lit(0)), size + most), lambda other: F.flatten(F.transform(
        span(F.lit(0), edits(other)), lambda k: F.transform(span(-most, most), lambda shift: part(F.col(a), other, k, shift))))))
    probing = left.where(F.col(a).isNotNull()).withColumn("_probe", F.explode(F.array_distinct(F.array_compact(probes))))
    match = [left[x] == right[y] for x, y in equal] + [F.col("_probe") == F.col("_part")]
    allowed = F.floor(F.greatest(F.length(a), F.length(b)) / letters_per_edit)
    found = probing.join(keyed, reduce(lambda x, y: x & y, match)).drop("_probe", "_part")
    return found.withColumn("edits", F.levenshtein(a, b)).where(F.col("edits") <= allowed).distinct()


def one_to_one(pairs: DataFrame, left: Sequence[str], right: Sequence[str], order: Sequence) -> DataFrame:
    """The pairs that remain if the best pair is taken first, and no left or right key twice.

    ``order`` sorts better pairs first; ties go to the lesser keys. Pairs that are the best for both
    their sides are taken together, so a few passes settle all of them.
    """
    workspace(pairs.sparkSession)
    order = [*order, *left, *right]
    rest, taken = pairs.checkpoint(), []
    while not rest.isEmpty():
        place = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        best = rest.withColumns({"_l": place(left), "_r": place(right)}).where("_l = 1 and _r = 1").drop("_l", "_r").checkpoint()
        taken.append(best)
        rest = (rest.join(best.select(*left).distinct(), list(left), "left_anti")
                .join(best.select(*right).distinct(), list(right), "left_anti").select(*pairs.columns).checkpoint())
    return reduce(DataFrame.union, taken) if taken else rest
