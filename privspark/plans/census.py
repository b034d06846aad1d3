"""Anonymity and re-identification jobs over the census microdata and the public voter roll.

Each job reads the tables it needs from ``root`` with their declared schemas and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their own names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.functions.generalize import clean_text, education_group, generalize_numeric, marital_group, mask_column
from privspark.operators import anonymity, audit
from privspark.session import fresh_output_dir
from privspark.sources.tables import read_table

IDENTIFIERS = ("person_id", "full_name", "ssn", "dob")


def census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_people")


def census_k_profile(spark: SparkSession, root: str) -> DataFrame:
    """k-anonymity on trimmed education and marital status for k = 1..10."""
    df = census(spark, root).select(
        clean_text("education").alias("education"), clean_text("marital_status").alias("marital_status")
    )
    return anonymity.k_profile(df, ["education", "marital_status"], range(1, 11))


CENSUS_K_PROFILE_SQL = """
WITH c AS (SELECT trim(education) AS e, trim(marital_status) AS m FROM census_people),
cls AS (SELECT e, m, count(*) AS n FROM c WHERE e IS NOT NULL AND m IS NOT NULL GROUP BY e, m),
s AS (SELECT min(n) AS smallest, count(*) AS classes, coalesce(sum(n), 0) AS used FROM cls),
ign AS (SELECT count(*) AS ignored FROM c WHERE e IS NULL OR m IS NULL)
SELECT k::INT AS k, coalesce(smallest >= k, true) AS k_anonymous, smallest::BIGINT AS smallest_class,
       classes::BIGINT AS classes, used::BIGINT AS rows_used, ignored::BIGINT AS rows_ignored
FROM range(1, 11) t(k), s, ign
"""


def _homogeneity_input(spark: SparkSession, root: str) -> DataFrame:
    return census(spark, root).select(
        education_group().alias("education_group"),
        marital_group().alias("marital_group"),
        clean_text("income_class").alias("income_class"),
    )


def census_homogeneity_check(spark: SparkSession, root: str) -> DataFrame:
    """Income distribution per generalized (education, marital) class, flagging homogeneous ones."""
    df = _homogeneity_input(spark, root)
    dist = anonymity.sensitive_distribution(df, ["education_group", "marital_group"], "income_class")
    return dist.select(
        "education_group",
        "marital_group",
        "income_class",
        F.col("n").cast("long").alias("n"),
        F.col("class_size").cast("long").alias("class_size"),
        "share",
        F.col("distinct_values").cast("long").alias("distinct_incomes"),
        (F.col("distinct_values") == 1).alias("homogeneous"),
    )


_GROUPS_SQL = """
g AS (
  SELECT CASE WHEN education_num < 9 THEN '<HS' WHEN education_num >= 9 THEN '>=HS' ELSE trim(education) END AS eg,
         CASE WHEN trim(marital_status) IN ('Never-married', 'Divorced', 'Separated') THEN 'Not Married' ELSE 'Married' END AS mg,
         trim(income_class) AS inc
  FROM census_people)
"""

CENSUS_HOMOGENEITY_CHECK_SQL = (
    "WITH "
    + _GROUPS_SQL
    + """,
cnt AS (SELECT eg, mg, inc, count(*) AS n FROM g WHERE eg IS NOT NULL AND inc IS NOT NULL GROUP BY eg, mg, inc)
SELECT eg AS education_group, mg AS marital_group, inc AS income_class, n::BIGINT AS n,
       (sum(n) OVER (PARTITION BY eg, mg))::BIGINT AS class_size,
       n / sum(n) OVER (PARTITION BY eg, mg) AS share,
       (count(*) OVER (PARTITION BY eg, mg))::BIGINT AS distinct_incomes,
       count(*) OVER (PARTITION BY eg, mg) = 1 AS homogeneous
FROM cnt
"""
)


def census_max_l(spark: SparkSession, root: str) -> DataFrame:
    """Largest probabilistic and entropy l of income over generalized education and marital classes.

    Used and ignored rows come out of the same grouping: NULL keys form their own groups,
    which are counted as ignored instead of being filtered in a separate pass.
    """
    df = _homogeneity_input(spark, root)
    counts = df.groupBy("education_group", "marital_group", "income_class").agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("education_group").isNull() | F.col("income_class").isNull()
    n = F.when(~bad, F.col("n"))
    per_class = counts.groupBy("education_group", "marital_group").agg(
        F.sum(n).alias("size"),
        F.max(n).alias("top"),
        F.sum(n * F.log2(n)).alias("nlogn"),
        F.sum(F.when(bad, F.col("n"))).alias("ignored"),
    )
    entropy = F.log2("size") - F.col("nlogn") / F.col("size")
    return per_class.agg(
        (F.lit(1.0) / F.max(F.col("top") / F.col("size"))).alias("prob_l"),
        F.pow(F.lit(2.0), F.min(entropy)).alias("entropy_l"),
        F.count("size").cast("long").alias("classes"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("rows_used"),
        F.coalesce(F.sum("ignored"), F.lit(0)).cast("long").alias("rows_ignored"),
    )


CENSUS_MAX_L_SQL = (
    "WITH "
    + _GROUPS_SQL
    + """,
cnt AS (SELECT eg, mg, inc, count(*) AS n FROM g WHERE eg IS NOT NULL AND inc IS NOT NULL GROUP BY eg, mg, inc),
p AS (SELECT eg, mg, n, n / sum(n) OVER (PARTITION BY eg, mg) AS p FROM cnt),
cls AS (SELECT eg, mg, sum(n) AS size, max(p) AS maxp, -sum(p * log2(p)) AS h FROM p GROUP BY eg, mg)
SELECT 1.0 / max(maxp) AS prob_l, pow(2.0, min(h)) AS entropy_l, count(*)::BIGINT AS classes,
       coalesce(sum(size), 0)::BIGINT AS rows_used,
       (SELECT count(*) FROM g WHERE eg IS NULL OR inc IS NULL)::BIGINT AS rows_ignored
FROM cls
"""
)


def _zip_sex_age(spark: SparkSession, root: str) -> DataFrame:
    return census(spark, root).select("zip", clean_text("sex").alias("sex"), "age")


def census_generalization_grid(spark: SparkSession, root: str) -> DataFrame:
    """Suppression cost on (zip, sex, age) for k in {3, 7} and zip generalized by 2 or 3 digits, age by 1."""
    df = _zip_sex_age(spark, root)
    grid = anonymity.generalization_grid(df, ["zip", "sex", "age"], "zip", [2, 3], {"age": 1}, [3, 7])
    return grid.select(
        F.col("k").cast("int"),
        F.col("level").cast("int").alias("n_zip"),
        F.lit(1).cast("int").alias("n_age"),
        F.col("classes").cast("long"),
        F.col("small_classes").cast("long"),
        "rows_to_suppress",
        "total_rows",
    )


CENSUS_GENERALIZATION_GRID_SQL = """
WITH c AS (SELECT zip, trim(sex) AS sex, age FROM census_people
           WHERE zip IS NOT NULL AND trim(sex) IS NOT NULL AND age IS NOT NULL),
grid AS (SELECT * FROM (VALUES (3, 2), (3, 3), (7, 2), (7, 3)) t(k, n_zip)),
cls AS (SELECT g.k, g.n_zip, zip - (zip % CAST(pow(10, g.n_zip) AS BIGINT)) AS gz, sex, age - (age % 10) AS ga, count(*) AS n
        FROM c, grid g GROUP BY ALL)
SELECT k::INT AS k, n_zip::INT AS n_zip, 1::INT AS n_age, count(*)::BIGINT AS classes,
       count(*) FILTER (WHERE n < k)::BIGINT AS small_classes,
       coalesce(sum(n) FILTER (WHERE n < k), 0)::BIGINT AS rows_to_suppress, sum(n)::BIGINT AS total_rows
FROM cls GROUP BY k, n_zip
"""


def generalized_release(df: DataFrame, n_zip: int = 2, n_age: int = 1, masked: str = "sex") -> DataFrame:
    """Drop identifiers, generalize zip and age by digits, mask one column, trim text QIs."""
    released = anonymity.drop_identifiers(df, IDENTIFIERS)
    columns = {
        "zip": generalize_numeric("zip", n_zip),
        "age": generalize_numeric("age", n_age),
        "sex": F.col("sex"),
        "education": clean_text("education"),
        "education_num": F.col("education_num"),
        "marital_status": clean_text("marital_status"),
        "hours_per_week": F.col("hours_per_week"),
        "income_class": F.col("income_class"),
    }
    if masked not in columns:
        raise ValueError(f"masked must be one of {', '.join(columns)}")
    columns[masked] = mask_column(masked)
    return released.select(*[c.alias(name) for name, c in columns.items()])


def census_generalized_release(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-identified census release as a Parquet table and return it as read back.

    The table goes to ``release`` under ``out_dir`` (or a fresh folder); existing output there is
    never replaced.
    """
    release = generalized_release(census(spark, root))
    path = out_dir or fresh_output_dir(spark, "census_release")
    release.write.mode("errorifexists").parquet(f"{path}/release")
    return spark.read.parquet(f"{path}/release")


CENSUS_GENERALIZED_RELEASE_SQL = """
SELECT zip - (zip % 100) AS zip, age - (age % 10) AS age, '*' AS sex, trim(education) AS education,
       education_num, trim(marital_status) AS marital_status, hours_per_week, income_class
FROM census_people
"""

def census_k_anonymous_release(spark: SparkSession, root: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Publish a k-anonymous census: zip and age generalized, persons in small classes withheld.

    Each person_id counts once. The release and a one-row report of the persons published and
    withheld are written as tables under ``out_dir`` (or a fresh folder).
    """
    people = census(spark, root).dropDuplicates(["person_id"]).select(
        generalize_numeric("zip", 2).alias("zip"),
        generalize_numeric("age", 1).alias("age"),
        clean_text("sex").alias("sex"),
        clean_text("education").alias("education"),
        "education_num",
        clean_text("marital_status").alias("marital_status"),
        "hours_per_week",
        "income_class",
    )
    classes = people.groupBy("zip", "sex", "age").agg(F.count(F.lit(1)).alias("persons"))
    released = people.join(classes.where(F.col("persons") >= k).drop("persons"), ["zip", "sex", "age"], "left_semi").select(people.columns)
    path = out_dir or fresh_output_dir(spark, "census_k_anonymous_release")
    released.write.mode("errorifexists").parquet(f"{path}/release")
    complete = F.col("zip").isNotNull() & F.col("sex").isNotNull() & F.col("age").isNotNull()
    published = F.coalesce(F.sum(F.when(complete & (F.col("persons") >= k), F.col("persons"))), F.lit(0))
    report = classes.agg(published.alias("published"), (F.coalesce(F.sum("persons"), F.lit(0)) - published).alias("withheld"))
    report.write.mode("errorifexists").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/release")


CENSUS_K_ANONYMOUS_RELEASE_SQL = """
WITH p AS (SELECT DISTINCT ON (person_id) zip - (zip % 100) AS zip, age - (age % 10) AS age, trim(sex) AS sex,
                  trim(education) AS education, education_num, trim(marital_status) AS marital_status,
                  hours_per_week, income_class
           FROM census_people)
SELECT * FROM p WHERE zip IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY zip, sex, age) >= 3
"""

DOB_QI_SETS = {
    "education,marital_status,sex": ["education", "marital_status", "sex"],
    "education,sex": ["education", "sex"],
    "marital_status,sex": ["marital_status", "sex"],
}


def census_dob_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Is birth date 2-diverse within the classes of three QI subsets?"""
    df = census(spark, root).select(
        clean_text("education").alias("education"),
        clean_text("marital_status").alias("marital_status"),
        clean_text("sex").alias("sex"),
        "dob",
    )
    return anonymity.qi_subset_diversity(df, DOB_QI_SETS, "dob", l=2.0)


def _dob_subset_sql(name: str, cols: list[str]) -> str:
    sel = ", ".join(f"trim({c}) AS {c}" for c in cols)
    nn = " AND ".join(f"trim({c}) IS NOT NULL" for c in cols)
    keys = ", ".join(cols)
    return f"""
SELECT '{name}' AS qi_set, count(*)::BIGINT AS classes, 1.0 / max(maxp) AS prob_l, pow(2.0, min(h)) AS entropy_l,
       bool_and(maxp <= 0.5) AS prob_diverse, bool_and(h >= 1 - 1e-12) AS entropy_diverse
FROM (SELECT {keys}, max(p) AS maxp, -sum(p * log2(p)) AS h
      FROM (SELECT {keys}, n / sum(n) OVER (PARTITION BY {keys}) AS p
            FROM (SELECT {keys}, dob, count(*) AS n FROM (SELECT {sel}, dob FROM census_people)
                  WHERE {nn} AND dob IS NOT NULL GROUP BY {keys}, dob))
      GROUP BY {keys})"""


CENSUS_DOB_DIVERSITY_SQL = "\nUNION ALL\n".join(_dob_subset_sql(n, c) for n, c in DOB_QI_SETS.items())


def ordered_head(spark: SparkSession, root: str) -> DataFrame:
    """First 100 census rows by person_id with the three columns of small anonymity exercises."""
    return anonymity.ordered_head(census(spark, root), "person_id", 100, ["person_id", "education", "marital_status", "income_class"])


ORDERED_HEAD_SQL = """
SELECT person_id, education, marital_status, income_class FROM census_people ORDER BY person_id LIMIT 100
"""


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Census rows that repeat an earlier row in every column."""
    return anonymity.duplicate_rows(census(spark, root))


DUPLICATE_ROWS_SQL = """
SELECT count(*)::BIGINT AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM census_people))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM census_people)))::BIGINT AS duplicate_rows
FROM census_people
"""


def equivalence_classes(spark: SparkSession, root: str) -> DataFrame:
    """Size of every (zip, trimmed sex, age) class, largest first."""
    out = anonymity.equivalence_classes(_zip_sex_age(spark, root), ["zip", "sex", "age"])
    return out.select("zip", "sex", "age", F.col("n").cast("long"))


EQUIVALENCE_CLASSES_SQL = """
SELECT zip, sex, age, count(*)::BIGINT AS n
FROM (SELECT zip, trim(sex) AS sex, age FROM census_people)
WHERE zip IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
GROUP BY zip, sex, age ORDER BY n DESC, zip, sex, age
"""


def suppression_cost(spark: SparkSession, root: str) -> DataFrame:
    """Classes on (zip, sex, age) smaller than 5 and the rows they hold."""
    out = anonymity.suppression_cost(_zip_sex_age(spark, root), ["zip", "sex", "age"], 5)
    return out.select(F.col("k").cast("int"), "small_classes", "rows_to_suppress", "total_rows")


SUPPRESSION_COST_SQL = """
WITH cls AS (SELECT zip, sex, age, count(*) AS n FROM (SELECT zip, trim(sex) AS sex, age FROM census_people)
             WHERE zip IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL GROUP BY ALL)
SELECT 5::INT AS k, count(*) FILTER (WHERE n < 5)::BIGINT AS small_classes,
       coalesce(sum(n) FILTER (WHERE n < 5), 0)::BIGINT AS rows_to_suppress, coalesce(sum(n), 0)::BIGINT AS total_rows
FROM cls
"""

PROFILED = ["zip", "age", "education_num", "hours_per_week", "sex", "education", "marital_status", "income_class"]


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of the census: non-NULL, distinct, min, max and mean."""
    return audit.table_stats(census(spark, root), PROFILED)


def _stats_sql(c: str, numeric: bool) -> str:
    mean = f"avg({c})::DOUBLE" if numeric else "NULL::DOUBLE"
    return (
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS non_null, count(DISTINCT {c})::BIGINT AS distinct_values, "
        f"min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value, {mean} AS mean FROM census_people"
    )


TABLE_STATS_SQL = "\nUNION ALL\n".join(_stats_sql(c, i < 4) for i, c in enumerate(PROFILED))


def lookup_record(spark: SparkSession, root: str, name: str | None = None, dob: str | None = None) -> DataFrame:
    """Every census row of one person; by default the person of the smallest person_id."""
    df = census(spark, root)
    if name is None and dob is None:
        first = df.agg(F.min_by(F.struct("full_name", "dob"), "person_id").alias("r")).first()
        if first is None or first["r"] is None:
            return df.where(F.lit(False))
        name, dob = first["r"]["full_name"], first["r"]["dob"]
    return audit.lookup_record(df, name, dob)


LOOKUP_RECORD_SQL = """
WITH t AS (SELECT full_name, dob FROM census_people ORDER BY person_id LIMIT 1)
SELECT c.* FROM census_people c, t
WHERE lower(regexp_replace(trim(c.full_name), ' +', ' ', 'g')) = lower(regexp_replace(trim(t.full_name), ' +', ' ', 'g'))
  AND c.dob = t.dob
"""

LINK_COLS = ["zip", "sex", "dob"]


def _link_side(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(id_col, "zip", clean_text("sex").alias("sex"), "dob")


def linkage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Link voters to census records on (zip, sex, dob) and flag unique matches."""
    voters = _link_side(read_table(spark, root, "voter_roll"), "voter_id")
    people = _link_side(census(spark, root), "person_id")
    return audit.linkage_audit(voters, people, LINK_COLS, "voter_id", "person_id")


LINKAGE_AUDIT_SQL = """
WITH c AS (SELECT zip, trim(sex) AS sex, dob, count(DISTINCT person_id) AS cand, min(person_id) AS pid
           FROM census_people WHERE zip IS NOT NULL AND trim(sex) IS NOT NULL AND dob IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT DISTINCT voter_id, zip, trim(sex) AS sex, dob FROM voter_roll)
SELECT v.voter_id, coalesce(c.cand, 0)::BIGINT AS candidates, coalesce(c.cand, 0) = 1 AS reidentified,
       CASE WHEN c.cand = 1 THEN c.pid END::BIGINT AS person_id
FROM v LEFT JOIN c ON v.zip = c.zip AND v.sex = c.sex AND v.dob = c.dob
"""


def linkage_risk_by_generalization(spark: SparkSession, root: str) -> DataFrame:
    """Share of voters uniquely re-identified as zip is generalized by 0 to 3 digits."""
    voters = _link_side(read_table(spark, root, "voter_roll"), "voter_id")
    people = _link_side(census(spark, root), "person_id")
    return audit.linkage_risk(voters, people, "zip", ["sex", "dob"], [0, 1, 2, 3], "voter_id", "person_id")


LINKAGE_RISK_BY_GENERALIZATION_SQL = """
WITH lv AS (SELECT * FROM range(0, 4) t(n)),
c AS (SELECT n, zip - (zip % CAST(pow(10, n) AS BIGINT)) AS gz, trim(sex) AS sex, dob, count(DISTINCT person_id) AS cand
      FROM census_people, lv WHERE zip IS NOT NULL AND trim(sex) IS NOT NULL AND dob IS NOT NULL GROUP BY ALL),
v AS (SELECT DISTINCT voter_id, zip, trim(sex) AS sex, dob FROM voter_roll
      WHERE zip IS NOT NULL AND trim(sex) IS NOT NULL AND dob IS NOT NULL),
m AS (SELECT lv.n, v.voter_id, coalesce(c.cand, 0) AS cand
      FROM v CROSS JOIN lv LEFT JOIN c ON c.n = lv.n AND c.gz = v.zip - (v.zip % CAST(pow(10, lv.n) AS BIGINT))
           AND c.sex = v.sex AND c.dob = v.dob)
SELECT lv.n::INT AS n_zip, count(m.voter_id)::BIGINT AS voters, count(*) FILTER (WHERE m.cand >= 1)::BIGINT AS matched,
       count(*) FILTER (WHERE m.cand = 1)::BIGINT AS unique_matches,
       CASE WHEN count(m.voter_id) > 0 THEN (count(*) FILTER (WHERE m.cand = 1)) / count(m.voter_id) END AS unique_rate
FROM lv LEFT JOIN m ON m.n = lv.n GROUP BY lv.n
"""


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Census row counts by trimmed marital status and sex."""
    df = census(spark, root)
    return audit.group_count(df, [clean_text("marital_status").alias("marital_status"), clean_text("sex").alias("sex")])


GROUP_COUNT_SQL = """
SELECT trim(marital_status) AS marital_status, trim(sex) AS sex, count(*)::BIGINT AS n FROM census_people GROUP BY 1, 2
"""


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean age by trimmed education and sex, flagging single-person groups."""
    df = census(spark, root)
    return audit.group_mean(df, [clean_text("education").alias("education"), clean_text("sex").alias("sex")], "age")


GROUP_MEAN_SQL = """
SELECT trim(education) AS education, trim(sex) AS sex, count(*)::BIGINT AS n, count(age)::BIGINT AS n_age,
       avg(age)::DOUBLE AS mean_age, count(age) = 1 AS exposes_value
FROM census_people GROUP BY 1, 2
"""


def differencing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recover one person's age from exact aggregates with and without them.

    The target is the smallest person_id that occurs on exactly one row with a known age; it
    is one bounded row, fetched to the driver to parameterize a single aggregation.
    """
    df = census(spark, root)
    singles = df.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"), F.first("age", ignorenulls=True).alias("age"))
    once = singles.where((F.col("n") == 1) & F.col("age").isNotNull()).agg(F.min("person_id").alias("pid")).first()
    schema = "attack string, recovered_age double, target_age long"
    if once is None or once["pid"] is None:
        return spark.createDataFrame([], schema)
    pid = once["pid"]
    target = df.where(F.col("person_id") == pid).select("age", "zip", clean_text("sex").alias("sex")).first()
    predicate = F.col("zip").eqNullSafe(F.lit(target["zip"]).cast("long")) & clean_text("sex").eqNullSafe(F.lit(target["sex"]))
    out = audit.differencing_audit(df, "person_id", "age", pid, predicate)
    return out.select("attack", F.col("recovered_age").cast("double"), F.lit(int(target["age"])).cast("long").alias("target_age"))


DIFFERENCING_AUDIT_SQL = """
WITH t AS (SELECT min(person_id) AS pid FROM (SELECT person_id FROM census_people GROUP BY person_id
                                                HAVING count(*) = 1 AND count(age) = 1)),
tr AS (SELECT c.person_id AS pid, c.age, c.zip, trim(c.sex) AS sex FROM census_people c, t WHERE c.person_id = t.pid),
a AS (SELECT c.* FROM census_people c WHERE c.age IS NOT NULL)
SELECT 'sum_difference' AS attack, (sum(a.age) - sum(a.age) FILTER (WHERE a.person_id <> tr.pid))::DOUBLE AS recovered_age, any_value(tr.age)::BIGINT AS target_age FROM a, tr
UNION ALL
SELECT 'mean_difference', (count(*) * avg(a.age) - (count(*) - 1) * avg(a.age) FILTER (WHERE a.person_id <> tr.pid))::DOUBLE, any_value(tr.age)::BIGINT FROM a, tr
UNION ALL
SELECT 'predicate_difference',
       (sum(a.age) FILTER (WHERE a.zip IS NOT DISTINCT FROM tr.zip AND trim(a.sex) IS NOT DISTINCT FROM tr.sex)
        - coalesce(sum(a.age) FILTER (WHERE a.zip IS NOT DISTINCT FROM tr.zip AND trim(a.sex) IS NOT DISTINCT FROM tr.sex AND a.person_id <> tr.pid), 0))::DOUBLE,
       any_value(tr.age)::BIGINT FROM a, tr
"""
