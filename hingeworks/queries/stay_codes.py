"""Tokenise and embed diagnosis, procedure and external cause codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hingeworks.functions.text import list_codes
from hingeworks.learning.skipgram import learn_code_vectors
from hingeworks.operators.embeddings import CodeVectors
from hingeworks.operators.neighbours import nearest_codes
from hingeworks.plans import stay_profile
from hingeworks.plans.stay_records import STAY_ENCODING
from hingeworks.queries import sql_parts
from hingeworks.sources.tables import read_table


def tokenize_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Split each stay's five code lists into arrays of lower-case codes."""
    code_arrays = [list_codes(col(name)).alias(name) for name in STAY_ENCODING.lists]
    return read_table(spark, folder, "stays").select("stay_id", *code_arrays)


CODE_ARRAYS_SQL = f"""
SELECT stay_id, {", ".join(f"{sql_parts.codes(name)} AS {name}" for name in sql_parts.CODE_LIST_COLUMNS)}
FROM stays
"""


def train_code_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train a 100-dimensional embedding for each code seen at least five times in its column."""
    return learn_code_vectors(read_table(spark, folder, "stays"), STAY_ENCODING.lists)


def embed_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Average the stored code embeddings for each stay and code list."""
    vectors = CodeVectors(read_table(spark, folder, "code_vectors"))
    stays = read_table(spark, folder, "stays")
    return vectors.embed_stacked(stays, STAY_ENCODING.lists, ["stay_id"])


LIST_MEANS_SQL = (
    f"WITH {sql_parts.embedded_lists('stays', 'stay_id')} SELECT * FROM list_means"
)


def code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-vocabulary admission codes per hospital, to indicate when to retrain."""
    vectors = CodeVectors(read_table(spark, folder, "code_vectors"))
    return stay_profile.code_coverage(read_table(spark, folder, "admissions"), vectors)


CODE_COVERAGE_SQL = f"""
WITH {sql_parts.code_lists("(SELECT DISTINCT * FROM admissions)", "event_id, hospital_id")},
vocabularies AS (SELECT list_name, list(code) AS known FROM code_vectors GROUP BY ALL),
marked AS (
    SELECT *, list_filter(codes, lambda c: NOT list_contains(coalesce(known, []), c)) AS strangers
    FROM code_lists LEFT JOIN vocabularies USING (list_name)
)
SELECT hospital_id, list_name, count(*) AS events, sum(len(codes))::BIGINT AS code_count,
       sum(len(strangers))::BIGINT AS unknown_count,
       len(list_distinct(flatten(list(strangers)))) AS distinct_unknown,
       count(*) FILTER (len(codes) > 0 AND len(strangers) = len(codes)) AS blind_events
FROM marked GROUP BY hospital_id, list_name
"""


def similar_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each stored code's five nearest neighbours in the same list by cosine similarity."""
    return nearest_codes(read_table(spark, folder, "code_vectors"))


NEAREST_CODES_SQL = """
WITH usable AS (
    SELECT list_name, code, embedding::DOUBLE[] AS v FROM code_vectors
    WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0
),
compared AS (
    SELECT a.list_name, a.code, b.code AS neighbour, list_cosine_similarity(a.v, b.v) AS cosine
    FROM usable a JOIN usable b ON a.list_name = b.list_name AND a.code <> b.code
)
SELECT list_name, code,
       (row_number() OVER (
           PARTITION BY list_name, code ORDER BY round(cosine, 9) DESC, neighbour
       ))::INT AS place,
       neighbour, cosine
FROM compared QUALIFY place <= 5
"""


def similar_learned_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Train embeddings on the stays and return their nearest neighbours for review before use."""
    return nearest_codes(train_code_embeddings(spark, folder))
