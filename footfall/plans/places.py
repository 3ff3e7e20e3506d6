"""Resolving variant spellings of one place to a canonical city name.

After the fixed normalisation, spellings of one place still differ in case, accents, spacing and
punctuation that the rules keep ("Montréal" and "Montreal", "Mc Allen" and "Mcallen"). Within a
state, spellings with the same folded key (lower case, accents folded, letters of any script only) are one
place; its canonical name is the spelling most businesses use (ties to the smallest spelling).
Grouping is by key, so no spelling is compared with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįłñńňòóôõöøōőŕřśšşťùúûüūůűųýÿźżž"
PLAIN = "aaaaaaaaacccdeeeeeeeeiiiiiilnnnoooooooorrssstuuuuuuuuyyzzz"


def place_key(city: Column | str) -> Column:
    """Folded key of a normalised city name: lower case, accents folded, letters of any script only."""
    c = F.col(city) if isinstance(city, str) else city
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, PLAIN), r"[^\p{L}\p{M}]|[\u0300-\u036F]", "")


def city_name_resolution(businesses: DataFrame) -> DataFrame:
    """Per state and normalised spelling: its folded key, the canonical spelling of that key,
    the number of staged business rows using the spelling and the number of spellings merged."""
    named = businesses.where(F.col("city").isNotNull()).withColumn("place_key", place_key("city"))
    spellings = named.groupBy("state", "city", "place_key").agg(F.count(F.lit(1)).alias("businesses"))
    keyed = spellings.where(F.col("place_key") != "")
    canon = keyed.groupBy("state", "place_key").agg(
        F.min_by("city", F.struct(-F.col("businesses"), F.col("city"))).alias("canonical_city"),
        F.count(F.lit(1)).alias("variants"))
    out = spellings.join(canon, ["state", "place_key"], "left")
    return out.select("state", "city", "place_key",
                      F.coalesce("canonical_city", "city").alias("canonical_city"),
                      "businesses", F.coalesce("variants", F.lit(1)).cast("long").alias("variants"))
