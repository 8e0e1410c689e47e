"""Pieces that several ``_SQL`` constants share, in DuckDB's dialect.

They restate the rules instead of importing them, so that comparing the two means something.
"""

FLAGS = ("dementia", "constipation", "deafness", "visual_impairment")
CODE_LIST_COLUMNS = (
    "primary_diagnoses",
    "secondary_diagnoses",
    "primary_procedures",
    "secondary_procedures",
    "external_causes",
)
# Bin edges by measure, in the order of the table's columns.
BIN_EDGES = {
    "hemoglobin": (-999, 12),
    "creatinine": (-999, 1.11),
    "albumin": (-999, 3.5, 5),
    "barthel": (-999, 20, 61, 91, 99),
    "pfeiffer": (-999, 2, 4, 8),
    "barthel_change": (-999, -20, 20),
    "pfeiffer_change": (-999, -2, 2),
}
MEASURE_BLOCKS = (
    "barthel",
    "pfeiffer",
    "hemoglobin",
    "creatinine",
    "albumin",
    "barthel_change",
    "pfeiffer_change",
)

STAY_CLASS = (
    "((stay_days >= 12)::INT + (stay_days >= 42)::INT + (stay_days >= 70)::INT)"
)
NO_NEGATIVE_FLAG = " AND ".join(f"coalesce({flag}, 0) >= 0" for flag in FLAGS)
TRAINABLE_STAYS = (
    f"(SELECT * FROM stays WHERE stay_days IS NOT NULL AND {NO_NEGATIVE_FLAG})"
)

INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

LABELLED_FILES = f"""
valid_lines AS (
    SELECT line_no, split_part(line, ',', 1) AS mail_id,
           TRY_CAST(split_part(line, ',', 2) AS INT) AS label
    FROM label_lines
    WHERE regexp_full_match(split_part(line, ',', 2), {INTEGER_PATTERN})
      AND TRY_CAST(split_part(line, ',', 2) AS INT) IS NOT NULL
),
winning_lines AS (
    SELECT * FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY line_no DESC) = 1
),
file_ids AS (
    SELECT *, CASE WHEN contains(file_name, 'TRAIN_')
                   THEN regexp_extract(file_name, '(?s).*TRAIN_([0-9]*)', 1) END AS mail_id
    FROM mail_files
),
labelled_files AS (
    SELECT f.*, w.line_no, CASE WHEN f.mail_id IS NULL THEN 0 ELSE w.label END AS label
    FROM file_ids f LEFT JOIN winning_lines w ON f.mail_id = w.mail_id
)"""

FORECAST_PAIRS = f"""
pairs AS (
    SELECT forecaster, predicted_class, hospital_id, discharged_at, {STAY_CLASS} AS true_class
    FROM (SELECT DISTINCT * FROM stay_forecasts) JOIN stays USING (stay_id)
    WHERE predicted_class IS NOT NULL AND stay_days IS NOT NULL
)"""

FILE_COLUMNS = {
    "stay_id": "BIGINT",
    "hospital_id": "BIGINT",
    "stay_days": "INT",
    **dict.fromkeys(list(BIN_EDGES)[:3], "DOUBLE"),
    **dict.fromkeys([*list(BIN_EDGES)[3:], *FLAGS], "INT"),
    **dict.fromkeys(CODE_LIST_COLUMNS, "VARCHAR"),
}

FILE_FIELDS = f"""
file_fields AS (
    SELECT *, regexp_extract_all(line || ';', '("[^"]*"|[^";]*);', 1) AS fields
    FROM stay_file_lines
    WHERE line <> '{";".join(FILE_COLUMNS)}'
      AND regexp_full_match(line || ';', '(("[^"]*"|[^";]*);){{19}}')
)"""


def file_records() -> str:
    """``records``: the accepted lines of ``stay_file_lines``, typed."""
    values, checks = [], []
    for place, (name, kind) in enumerate(FILE_COLUMNS.items(), start=1):
        text = f"""nullif(trim(nullif(fields[{place}], ''), '"'), 'NA')"""
        values.append(f"TRY_CAST({text} AS {kind}) AS {name}")
        if kind != "VARCHAR":
            pattern = DECIMAL_PATTERN if kind == "DOUBLE" else INTEGER_PATTERN
            fits = f"regexp_full_match({text}, {pattern}) AND {name} IS NOT NULL"
            checks.append(f"(coalesce({text}, '') = '' OR {fits})")
    return f"""{FILE_FIELDS},
records AS (
    SELECT * FROM (SELECT *, {", ".join(values)} FROM file_fields) WHERE {" AND ".join(checks)}
)"""


def tokens(text: str) -> str:
    separator = r"[ \t\n\x0B\f\r]"
    trimmed = f"regexp_replace(lower({text}), '{separator}+$', '')"
    return f"""CASE WHEN coalesce({text}, '') = '' THEN ['']
                    WHEN {trimmed} = '' THEN []
                    ELSE regexp_split_to_array({trimmed}, '{separator}') END"""


def hashed_tokens(texts: str, key: str, legacy: bool = False) -> str:
    """``hashed``: ``(key, token, bucket)`` for each token in the ``content`` of ``texts``.

    The bucket is MurmurHash3 (x86, 32 bits, seed 42) modulo 1000.
    """

    def times(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"

    def rotate(value: str, bits: int) -> str:
        return f"({times(value, 2**bits)} | (({value}) >> {32 - bits}))"

    def scramble(word: str) -> str:
        return times(rotate(times(word, 0xCC9E2D51), 15), 0x1B873593)

    mixed = times(
        rotate(f"xor(h, {scramble('w')})", 13) + " * 5 + 3864292196::UBIGINT", 1
    )
    extended = "list_transform(tail, lambda b: if(b > 127, b + 4294967040::UBIGINT, b))"
    packed = (
        "list_sum(list_transform({}, lambda b, j: b << (8 * j - 8)::UBIGINT))::UBIGINT"
    )
    folded = f"list_reduce(words || {extended if legacy else '[]'}, lambda h, w: {mixed}, seed)"
    if not legacy:
        folded = f"xor({folded}, {scramble('packed_tail')})"
    return f"""
token_rows AS (SELECT {key}, unnest({tokens("content")}) AS token FROM {texts}),
token_bytes AS (
    SELECT token, strlen(token) AS n, 42::UBIGINT AS seed,
           list_transform(regexp_extract_all(hex(encode(token)), '..'),
                          lambda pair: ('0x' || pair)::UBIGINT) AS bytes
    FROM (SELECT DISTINCT token FROM token_rows)
),
token_words AS (
    SELECT *, list_transform(range(n // 4),
                             lambda i: {packed.format("bytes[4 * i + 1 : 4 * i + 4]")}) AS words,
           bytes[n // 4 * 4 + 1 :] AS tail,
           coalesce({packed.format("bytes[n // 4 * 4 + 1 :]")}, 0) AS packed_tail
    FROM token_bytes
),
mix_1 AS (SELECT token, xor({folded}, n::UBIGINT) AS h FROM token_words),
mix_2 AS (SELECT token, {times("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM mix_1),
mix_3 AS (SELECT token, {times("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mix_2),
mix_4 AS (SELECT token, xor(h, h >> 16)::BIGINT AS h FROM mix_3),
hashed AS (
    SELECT {key}, token,
           ((if(h >= 2147483648, h - 4294967296, h) % 1000 + 1000) % 1000)::INT AS bucket
    FROM token_rows JOIN mix_4 USING (token)
)"""


def mail_margins(texts: str, key: str) -> str:
    """``margins``: the rows of ``texts`` with each stored model's ``model_id`` and ``margin``."""
    return f"""{hashed_tokens(texts, key)},
bucket_weights AS (
    SELECT model_id, unnest(range(-1, 1000)) AS bucket, unnest([intercept] || weights) AS weight
    FROM spam_models
),
margins AS (
    SELECT * FROM {texts} JOIN (
        SELECT {key}, model_id, sum(weight) AS margin
        FROM (SELECT {key}, bucket FROM hashed UNION ALL SELECT {key}, -1 FROM {texts})
        JOIN bucket_weights USING (bucket) GROUP BY ALL
    ) USING ({key})
)"""


def roc_auc_by_group(scores: str, groups: str) -> str:
    """A query for each group's label counts and ROC area, by the rank-sum formula."""
    return f"""
SELECT {groups}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(label * mid_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_area
FROM (
    SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY margin)
              + (count(*) OVER (PARTITION BY {groups}, margin) - 1) / 2 AS mid_rank
    FROM {scores} WHERE label IN (0, 1) AND NOT isnan(margin)
)
GROUP BY {groups}"""


def filled(measure: str) -> str:
    return f"if({measure} IS NULL OR isnan({measure}), -1000, {measure})"


def measure_bin(measure: str, recode: bool = True) -> str:
    value = filled(measure)
    if recode and measure == "albumin":
        value = f"if({value} > 3.5, 1.0, {value})"
    return (
        "("
        + " + ".join(f"({value} >= {edge}::DOUBLE)::INT" for edge in BIN_EDGES[measure])
        + ")"
    )


def flag_width(flag: str, fitted_on: str = TRAINABLE_STAYS) -> str:
    return f"(SELECT coalesce(max(coalesce({flag}, 100)), 0) FROM {fitted_on})"


def one_hot(category: str, width: str | int) -> str:
    return f"list_transform(range({width}), lambda slot: (slot = {category})::DOUBLE)"


def one_hot_slots(width: str, recode: bool = True) -> str:
    """All flag and measure slots; ``{flag}`` in ``width`` stands for the flag's name."""
    flags = [
        one_hot(f"coalesce({flag}, 100)", width.format(flag=flag)) for flag in FLAGS
    ]
    bins = [
        one_hot(measure_bin(name, recode), len(BIN_EDGES[name]))
        for name in MEASURE_BLOCKS
    ]
    return f"flatten([{', '.join(flags + bins)}])"


def with_fitted_slots(records: str) -> str:
    """``records`` with their one-hot ``slots`` under the widths of the trainable stays."""
    widths = ", ".join(f"{flag_width(flag)} AS {flag}_width" for flag in FLAGS)
    slots = one_hot_slots("{flag}_width")
    return f"(SELECT *, {slots} AS slots FROM (SELECT *, {widths} FROM {records}))"


def ones(slots: str) -> str:
    numbered = (
        f"list_transform({slots}, lambda value, i: if(value = 1, i - 1, -1)::INT)"
    )
    return f"list_filter({numbered}, lambda i: i >= 0)"


def codes(text: str) -> str:
    return f"list_filter(string_split(lower(coalesce({text}, '')), ';'), lambda code: code <> '')"


def code_lists(records: str, keys: str) -> str:
    """``code_lists``: ``(keys, list_name, codes)`` for each record and list."""
    lists = [
        f"SELECT {keys}, '{name}' AS list_name, {codes(name)} AS codes FROM {records}"
        for name in CODE_LIST_COLUMNS
    ]
    return f"code_lists AS ({' UNION ALL '.join(lists)})"


def embedded_lists(records: str, key: str) -> str:
    """``list_means`` per record and list, and ``embedded`` with each record's 500 values."""
    return f"""{code_lists(records, key)},
axis_sums AS (
    SELECT {key}, list_name, axis, sum(value::DOUBLE) AS total, count(*) AS known
    FROM (SELECT {key}, list_name, unnest(codes) AS code FROM code_lists)
    JOIN (SELECT list_name, code, unnest(range(100)) AS axis, unnest(embedding) AS value
          FROM code_vectors) USING (list_name, code)
    GROUP BY ALL
),
list_sums AS (
    SELECT {key}, list_name, list(total ORDER BY axis) AS totals, max(known) AS known
    FROM axis_sums GROUP BY ALL
),
list_means AS (
    SELECT {key}, list_name, len(codes)::INT AS code_count, coalesce(known, 0)::INT AS known_count,
           list_transform(coalesce(totals, repeat([0::DOUBLE], 100)),
                          lambda total: total / greatest(len(codes), 1)) AS embedding
    FROM code_lists LEFT JOIN list_sums USING ({key}, list_name)
),
embedded AS (
    SELECT {key},
           flatten(list(embedding ORDER BY list_position({list(CODE_LIST_COLUMNS)}, list_name))) AS means
    FROM list_means GROUP BY ALL
)"""


SCORED_EVENTS = f"""
distinct_events AS (SELECT DISTINCT * FROM admissions),
{embedded_lists("distinct_events", "event_id")},
event_features AS (
    SELECT *, {one_hot_slots("100")} || means AS features,
           (SELECT arg_max(weights, model_id) FROM stay_models) AS weights,
           (SELECT arg_max(intercepts, model_id) FROM stay_models) AS intercepts
    FROM distinct_events JOIN embedded USING (event_id)
),
event_margins AS (
    SELECT event_id, stay_id, hospital_id, recorded_at,
           CASE WHEN {" AND ".join(f"coalesce({flag}, 0) BETWEEN 0 AND 100" for flag in FLAGS)}
                THEN list_transform(weights,
                                    lambda w, c: intercepts[c] + list_dot_product(w, features))
           END AS margins
    FROM event_features
),
scored_events AS (
    SELECT *, (list_position(margins, list_max(margins)) - 1)::INT AS predicted_class
    FROM event_margins
)"""
