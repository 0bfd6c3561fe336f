"""Streets that changed their name: pairing vanished names with the new ones of a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.functions.text import fold
from cepdim.sources.scratch import stored

LEAST_SIMILARITY = 0.7
STREET = ("cod_cidade", "rua")


def trigrams(text: Column) -> Column:
    """The distinct runs of three characters; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(3))))


def similarity(a: Column, b: Column) -> Column:
    """Trigrams that both texts have, divided by those that either has."""
    x, y = trigrams(fold(a)), trigrams(fold(b))
    return F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y))


def renamed_streets(old: DataFrame, new: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of a street that is gone and a new one of its city, where the names are alike
    or an old row of the one has the postal code of a new row of the other.

    A street is a city and a folded street text; it is shown as its row that sorts first
    is spelled. Every pair with a trigram similarity of ``least`` or more is found.
    """
    # Both are read several times below, and the new rows may be a whole build.
    was = stored(_coded_streets(old), "old-streets")
    now = stored(_coded_streets(new), "new-streets")
    gone = stored(_names(was).join(now, ["cod_cidade", "key"], "left_anti"), "gone-streets")
    fresh = stored(_names(now).join(was, ["cod_cidade", "key"], "left_anti"), "fresh-streets")
    alike = _candidates(gone, fresh, least).withColumn("same_code", F.lit(False))

    def codes(df: DataFrame, names: DataFrame, out: str) -> DataFrame:
        coded = df.where("codigo IS NOT NULL").select("cod_cidade", "key", "codigo").distinct()
        return coded.join(names, ["cod_cidade", "key"]).select(
            "cod_cidade", "codigo", F.col("rua").alias(out)
        )

    moved = codes(was, gone, "old_rua").join(codes(now, fresh, "new_rua"), ["cod_cidade", "codigo"])
    moved = moved.select("cod_cidade", "old_rua", "new_rua", F.lit(True).alias("same_code"))
    pairs = alike.union(moved).groupBy("cod_cidade", "old_rua", "new_rua")
    return (
        pairs.agg(F.max("same_code").alias("same_code"))
        .withColumn("similarity", similarity(F.col("old_rua"), F.col("new_rua")))
        .where(F.col("same_code") | (F.col("similarity") >= least))
    )


def _coded_streets(df: DataFrame) -> DataFrame:
    known = df.where(F.col("cod_cidade").isNotNull() & F.col("rua").isNotNull())
    return known.select("cod_cidade", fold("rua").alias("key"), "rua", "codigo")


def _names(streets: DataFrame) -> DataFrame:
    return streets.groupBy("cod_cidade", "key").agg(F.min("rua").alias("rua"))


def _candidates(gone: DataFrame, fresh: DataFrame, least: float) -> DataFrame:
    """Pairs that may reach the similarity: no pair of a city that does is left out.

    Each name's trigrams are put in one order, rarest first. Two names that share a part
    ``least`` of them must then share one among their first few, so only names that meet
    in such a rare trigram are looked at. In a large city these are still many. Where the
    trigram stands in both names and how far their bitmaps differ rule out nearly all of
    them, so that few texts are compared.
    """
    both = gone.select(*STREET, F.lit("old").alias("side")).union(
        fresh.select(*STREET, F.lit("new"))
    )
    grams = both.select(*STREET, "side", F.explode(trigrams(fold("rua"))).alias("gram"))
    # Each trigram sets one of 128 bits.
    place = F.pmod(F.xxhash64("gram"), F.lit(128)).cast("int").alias("place")
    uses = grams.groupBy("gram").agg(F.count("*").alias("uses")).select("*", place)
    # There are few different trigrams. Once they are stored, Spark knows it and need not
    # shuffle every name's trigrams to join them.
    uses = stored(uses, "trigram-uses")
    bits = [F.when(F.floor(F.col("place") / 64) == half, F.expr("shiftleft(1L, place % 64)")) for half in (0, 1)]
    ordered = (
        grams.join(uses, "gram")
        .withColumns({f"bits{half}": b for half, b in enumerate(bits)})
        .groupBy(*STREET, "side")
        .agg(
            F.count("*").alias("n"),
            *[F.coalesce(F.bit_or(f"bits{half}"), F.lit(0)).alias(f"bits{half}") for half in (0, 1)],
            F.sort_array(F.collect_list(F.struct("uses", "gram"))).alias("grams"),
        )
    )
    # The small amount keeps rounding from cutting a trigram too many.
    must_share = F.ceil(F.col("n") * least - 1e-9).cast("int")
    first = F.slice("grams.gram", F.lit(1), (F.col("n") - must_share + 1).cast("int"))
    rare = ordered.select(*STREET, "side", "n", "bits0", "bits1", F.posexplode(first).alias("at", "gram"))

    def side(name: str) -> DataFrame:
        rows = rare.where(F.col("side") == name)
        own = [F.col(c).alias(f"{name}_{c}") for c in ("rua", "n", "bits0", "bits1", "at")]
        return rows.select("cod_cidade", "gram", *own)

    total = F.col("old_n") + F.col("new_n")
    left = F.least(F.col("old_n") - F.col("old_at"), F.col("new_n") - F.col("new_at"))
    differ = sum(
        F.bit_count(F.col(f"old_bits{half}").bitwiseXOR(F.col(f"new_bits{half}"))) for half in (0, 1)
    )
    near = (left + 1e-9 >= total * least / (1 + least)) & (
        differ <= total * (1 - least) / (1 + least) + 1e-9
    )
    met = side("old").join(side("new"), ["cod_cidade", "gram"]).where(near)
    return met.select("cod_cidade", "old_rua", "new_rua").distinct()
