"""Match employers that people typed as text to the companies that they mean.

Comparing every text with every company name would grow with the product of both.
Instead, a name is cut into one piece more than it may have differences from its partner,
so at least one piece is left unchanged, close to its old place.  Names meet over such
pieces and are then compared in full, which loses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.typed_text import cleaned_name
from staywise.workspace import materialize

#: Names in a block before it is split, so that a common word such as "group" fills no single task.
BLOCK_NAMES = 1000


def employer_in(subtitle: Column) -> Column:
    """``Lortal`` of ``Lortal · Full-time``, cleaned."""
    return cleaned_name(F.substring_index(subtitle, "·", 1))


def match_employer_names(careers: DataFrame, companies: DataFrame) -> DataFrame:
    """The company meant by each employer text of jobs without a company id.

    Returns ``subtitle, jobs, company_id, distance, candidates``.  A company is near if at most
    a tenth of the longer name's characters differ.  ``distance`` is the least one among near
    companies and ``candidates`` counts the companies at it; ``company_id`` is set if there is
    only one.  An empty name is near nothing.
    """
    entries = careers.select(F.explode("jobs").alias("job")).where("job.company_id is null and job.subtitle is not null")
    typed = entries.groupBy(F.col("job.subtitle").alias("subtitle")).agg(F.count("*").alias("jobs")).withColumn("employer", employer_in(F.col("subtitle")))
    typed = materialize(typed, "typed-employers")
    known = companies.select("company_id", cleaned_name(F.col("name")).alias("name")).where("name <> ''")
    known = materialize(known.groupBy("name").agg(F.count("*").alias("companies"), F.min("company_id").alias("company_id")), "company-names")
    found = nearest_names(typed.where("employer <> ''").select("employer").distinct(), known)
    out = typed.join(found, "employer", "left")
    return out.select("subtitle", "jobs", "company_id", "distance", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def nearest_names(employers: DataFrame, known: DataFrame) -> DataFrame:
    """``employer, company_id, distance, candidates`` for each employer that has a near name.

    ``employers`` are distinct; ``known`` has a row for each ``name`` with its number of
    ``companies`` and one ``company_id``.
    """
    exact = employers.join(known, F.col("employer") == F.col("name")).select("employer", "name", "companies", "company_id", F.lit(0).alias("distance"))
    others = employers.join(known.select(F.col("name").alias("employer")), "employer", "left_anti")
    pairs = near_pairs(others, known.select("name")).join(known, "name").select("employer", "name", "companies", "company_id", "distance")
    # Sums for each distance combine before the shuffle, however many companies are near.
    levels = exact.unionByName(pairs).groupBy("employer", "distance").agg(F.sum("companies").alias("candidates"), F.min("company_id").alias("company_id"))
    least = levels.groupBy("employer").agg(F.min_by(F.struct("company_id", "candidates"), "distance").alias("best"), F.min("distance").alias("distance"))
    return least.select("employer", F.when(F.col("best.candidates") == 1, F.col("best.company_id")).alias("company_id"), "distance", F.col("best.candidates").alias("candidates"))


def near_pairs(employers: DataFrame, names: DataFrame, block_names: int = BLOCK_NAMES) -> DataFrame:
    """``employer, name, distance`` of all different texts of which at most a tenth differs."""
    length = F.length("name")
    # With ``differences`` allowed, the longer text of a pair has 10 to 19 characters for 1, and so on.
    pieces = names.select("name", length.alias("length"), F.explode(F.expr("sequence(length(name) div 10, (length(name) * 10 div 9) div 10)")).alias("differences"))
    pieces = pieces.where("differences > 0").select("*", F.explode(F.expr("sequence(0, differences)")).alias("piece"))
    blocks = pieces.select("name", block_key(F.col("name"), F.lit(0)).alias("key"))

    lengths = names.select(length.alias("length")).distinct()  # a row for each length that occurs
    own = F.expr("sequence(length(employer) - length(employer) div 10, length(employer) * 10 div 9)")
    wanted = employers.where("length(employer) > 8").select("employer", F.explode(own).alias("length")).join(lengths, "length")
    wanted = wanted.withColumn("differences", F.expr("greatest(length, length(employer)) div 10")).where("differences > 0")
    wanted = wanted.select("*", F.explode(F.expr("sequence(0, differences)")).alias("piece"), (F.length("employer") - F.col("length")).alias("longer"))
    # What is added before a piece moves it, and the rest of the difference in length comes after it.
    moves = F.expr("sequence(cast(ceil((longer - differences) / 2) as int), cast(floor((longer + differences) / 2) as int))")
    wanted = wanted.select("*", F.explode(moves).alias("moved")).where("piece * length div (differences + 1) + moved >= 0")
    wanted = wanted.select("employer", block_key(F.col("employer"), F.col("moved")).alias("key")).distinct()

    parts = blocks.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > block_names)
    parts = parts.select("key", F.ceil(F.col("n") / block_names).cast("int").alias("parts"))
    blocks = blocks.join(parts, "key", "left").select("name", "key", F.expr("pmod(hash(name), coalesce(parts, 1))").alias("part"))
    wanted = wanted.join(parts, "key", "left").select("employer", "key", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")).alias("part"))
    limit = F.expr("greatest(length(employer), length(name)) div 10")
    met = wanted.join(blocks, ["key", "part"]).where(F.abs(F.length("employer") - F.length("name")) <= limit)
    compared = met.select("employer", "name").distinct().withColumn("distance", F.levenshtein("employer", "name"))
    return compared.where(F.col("distance") <= limit)


def block_key(text: Column, moved: Column) -> Column:
    """Hash of a piece of ``text``, with the length and differences that it was cut for."""
    count = F.col("differences") + 1
    start = F.floor(F.col("piece") * F.col("length") / count)
    end = F.floor((F.col("piece") + 1) * F.col("length") / count)
    cut = [F.col(c).cast("int") for c in ("length", "differences", "piece")]
    return F.xxhash64(*cut, F.substr(text, (start + moved + 1).cast("int"), (end - start).cast("int")))
