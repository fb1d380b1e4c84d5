"""DuckDB SQL stating what each table job returns, over the tables as views.

Each constant is one statement over views named like the tables (``app_users``,
``catalog_entries``, ``catalog_manifest``, ``load_requests``) and computes the job's
result for the pinned parameters of :mod:`dimloom.plans.defaults`. The tests run the
jobs on Spark and these statements in DuckDB and compare the rows. The statements are
written independently of the Spark code, with window functions where the jobs use
grouped maxima, so that both have to agree on the semantics, not on the plan.
"""

# Catalog lines of manifest files with stripped date and code text, parsed date and
# normalised code.
_PARSED_LINES = r"""
stripped AS (
    SELECT e.catalog_file, e.id, e.valor, e.created_at,
           CAST(m.group_id AS INTEGER) AS group_id,
           regexp_replace(e.created_at, '^[ \t]+|[ \t]+$', '', 'g') AS t,
           regexp_replace(e.valor, '^[ \t]+|[ \t]+$', '', 'g') AS v
    FROM catalog_entries e JOIN catalog_manifest m ON e.catalog_file = m.file_name
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN v IS NULL OR v = '' THEN NULL
                WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN
                    CASE WHEN starts_with(v, '-')
                              AND coalesce(nullif(ltrim(regexp_replace(v, '^[+-]', ''), '0'), ''), '0') <> '0'
                         THEN '-' || ltrim(regexp_replace(v, '^[+-]', ''), '0')
                         ELSE coalesce(nullif(ltrim(regexp_replace(v, '^[+-]', ''), '0'), ''), '0') END
                ELSE v END AS code
    FROM stripped
)"""


def _conformed(start: str, end: str) -> str:
    return _PARSED_LINES + f""",
conformed AS (
    SELECT nullif(id, '') AS Caracteristica_Desc, code AS Codigo_Caracteristica_Op, ts AS Fecha_Creacion,
           group_id AS Grupo_Caracteristica_Id, ts AS Fecha_Modificacion, catalog_file
    FROM parsed
    WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'
)"""


_CONFORMED_FULL = _conformed("2020-01-01 00:00:00", "2024-06-17 00:00:00")
_CONFORMED_DELTA = _conformed("2024-06-15 00:00:00", "2024-06-16 00:00:00")

# One code per (group, label): latest time, then integer codes over others and the
# larger integer, then the greatest code text.
_LOOKUPS = """,
ranked_codes AS (
    SELECT Grupo_Caracteristica_Id AS group_id, Caracteristica_Desc AS label, Codigo_Caracteristica_Op AS code,
           row_number() OVER (
               PARTITION BY Grupo_Caracteristica_Id, Caracteristica_Desc
               ORDER BY Fecha_Creacion DESC,
                        CASE WHEN regexp_full_match(Codigo_Caracteristica_Op, '-?[0-9]+') THEN 1 ELSE 0 END DESC,
                        TRY_CAST(Codigo_Caracteristica_Op AS HUGEINT) DESC NULLS LAST,
                        Codigo_Caracteristica_Op DESC) AS rn
    FROM conformed
    WHERE Caracteristica_Desc IS NOT NULL AND Codigo_Caracteristica_Op IS NOT NULL
),
lookups AS (SELECT group_id, label, code FROM ranked_codes WHERE rn = 1),
lk AS (SELECT label, code FROM lookups WHERE group_id = 10)"""

_WITH_LOOKUPS = "WITH " + _CONFORMED_FULL.lstrip() + _LOOKUPS

_USER_COLUMNS = ("age, created_at, updated_at, document, document_type, email, family_type, "
                 "first_name, fullname, vpc_desarrollo, vpc_fidelizacion")

_DIMENSION_SELECT = """
    SELECT u.user_id,
           u.age AS Cant_Edad, u.created_at AS Fecha_Creacion, u.updated_at AS Fecha_Modificacion,
           u.document AS Numero_Identificacion, u.document_type AS Tipo_Identificacion_Cd,
           u.email AS Email_Txt, u.family_type AS Tipo_Familia_Txt, u.first_name AS Primer_Nombre_Txt,
           u.fullname AS Nombre_Completo_Txt,
           coalesce(d.code, lower(u.vpc_desarrollo), '-1') AS Vpc_Desarrollo_Op,
           coalesce(f.code, lower(u.vpc_fidelizacion), '-1') AS Vpc_Fidelizacion_Op
    FROM app_users u
    LEFT JOIN lk d ON lower(u.vpc_desarrollo) = d.label
    LEFT JOIN lk f ON lower(u.vpc_fidelizacion) = f.label
    WHERE u.document IS NOT NULL"""

_DIMENSION_COLUMNS = ("Cant_Edad, Fecha_Creacion, Fecha_Modificacion, Numero_Identificacion, "
                      "Tipo_Identificacion_Cd, Email_Txt, Tipo_Familia_Txt, Primer_Nombre_Txt, "
                      "Nombre_Completo_Txt, Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op")

# WITH clause defining ``dim``: the user dimension with each row's user id.
USER_DIMENSION_CTE = _WITH_LOOKUPS + ",\ndim AS (" + _DIMENSION_SELECT + "\n)"

USER_EXTRACT_SQL = f"SELECT {_USER_COLUMNS} FROM app_users WHERE document IS NOT NULL"

USER_RENAME_SQL = """
SELECT age AS Cant_Edad, created_at AS Fecha_Creacion, updated_at AS Fecha_Modificacion,
       document AS Numero_Identificacion, document_type AS Tipo_Identificacion_Cd, email AS Email_Txt,
       family_type AS Tipo_Familia_Txt, first_name AS Primer_Nombre_Txt, fullname AS Nombre_Completo_Txt,
       vpc_desarrollo AS Vpc_Desarrollo_Op, vpc_fidelizacion AS Vpc_Fidelizacion_Op
FROM app_users"""

LOWERCASE_COLUMNS_SQL = """
SELECT user_id, lower(vpc_desarrollo) AS vpc_desarrollo, lower(vpc_fidelizacion) AS vpc_fidelizacion
FROM app_users"""

FILL_NULL_SENTINEL_SQL = """
SELECT user_id, coalesce(vpc_desarrollo, '-1') AS vpc_desarrollo, coalesce(vpc_fidelizacion, '-1') AS vpc_fidelizacion
FROM app_users"""

DATE_RANGE_FILTER_SQL = """
SELECT * FROM app_users
WHERE created_at >= TIMESTAMP '2023-01-01 00:00:00' AND created_at <= TIMESTAMP '2023-12-31 00:00:00'"""

DELTA_WINDOW_FILTER_SQL = """
SELECT * FROM app_users
WHERE created_at >= TIMESTAMP '2024-06-15 00:00:00' AND created_at < TIMESTAMP '2024-06-16 00:00:00'"""

FULL_WINDOW_FILTER_SQL = """
SELECT * FROM app_users
WHERE created_at >= TIMESTAMP '2020-01-01 00:00:00' AND created_at < TIMESTAMP '2024-06-17 00:00:00'"""

EXTRACT_ROW_COUNT_SQL = "SELECT count(*) AS rows_read FROM app_users WHERE document IS NOT NULL"

# Parsing and normalising every catalog line, including lines of unlisted files.
_ALL_LINES_PARSED = _PARSED_LINES.replace(
    "FROM catalog_entries e JOIN catalog_manifest m ON e.catalog_file = m.file_name",
    "FROM catalog_entries e LEFT JOIN catalog_manifest m ON e.catalog_file = m.file_name")

PARSE_TIMESTAMP_SQL = "WITH " + _ALL_LINES_PARSED.lstrip() + """
SELECT catalog_file, created_at, ts AS parsed FROM parsed"""

CODE_TO_STRING_SQL = "WITH " + _ALL_LINES_PARSED.lstrip() + """
SELECT catalog_file, valor, code FROM parsed"""

AUDIT_COLUMN_COPY_SQL = "WITH " + _ALL_LINES_PARSED.lstrip() + """
SELECT catalog_file, id, valor, ts AS Fecha_Creacion, ts AS Fecha_Modificacion FROM parsed"""

CATALOG_RENAME_SQL = """
SELECT id AS Caracteristica_Desc, valor AS Codigo_Caracteristica_Op, created_at AS Fecha_Creacion
FROM catalog_entries"""

CATALOG_GROUP_TAG_SQL = """
SELECT e.catalog_file, e.id, e.valor, e.created_at, CAST(m.group_id AS INTEGER) AS Grupo_Caracteristica_Id
FROM catalog_entries e JOIN catalog_manifest m ON e.catalog_file = m.file_name"""

CATALOG_LOAD_ALL_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """
SELECT Caracteristica_Desc, Codigo_Caracteristica_Op, Fecha_Creacion, Grupo_Caracteristica_Id, Fecha_Modificacion
FROM conformed"""

CATALOG_CONFORM_SQL = CATALOG_LOAD_ALL_SQL + "\nWHERE catalog_file = 'rating_levels.csv'"

LOOKUP_BUILD_SQL = _WITH_LOOKUPS + "\nSELECT label, code FROM lk"

LOOKUP_BUILD_ALL_GROUPS_SQL = _WITH_LOOKUPS + "\nSELECT group_id, label, code FROM lookups"

LOOKUP_RECODE_SQL = _WITH_LOOKUPS + """
SELECT u.user_id, u.age, u.created_at, u.updated_at, u.document, u.document_type, u.email, u.family_type,
       u.first_name, u.fullname,
       coalesce(d.code, u.vpc_desarrollo) AS vpc_desarrollo,
       coalesce(f.code, u.vpc_fidelizacion) AS vpc_fidelizacion
FROM app_users u
LEFT JOIN lk d ON u.vpc_desarrollo = d.label
LEFT JOIN lk f ON u.vpc_fidelizacion = f.label"""


def _swap(column: str, source: str = "u") -> str:
    return (f"coalesce((SELECT code FROM lk WHERE lk.label = {source}.{column}), {source}.{column})")


LOOKUP_RECODE_ALL_STRINGS_SQL = _WITH_LOOKUPS + f"""
SELECT u.user_id, u.age, u.created_at, u.updated_at,
       {_swap('document')} AS document, {_swap('document_type')} AS document_type,
       {_swap('email')} AS email, {_swap('family_type')} AS family_type,
       {_swap('first_name')} AS first_name, {_swap('fullname')} AS fullname,
       {_swap('vpc_desarrollo')} AS vpc_desarrollo, {_swap('vpc_fidelizacion')} AS vpc_fidelizacion
FROM app_users u"""

USER_DIMENSION_SQL = USER_DIMENSION_CTE + f"\nSELECT {_DIMENSION_COLUMNS} FROM dim"

USER_DIMENSION_ALL_STRINGS_SQL = USER_DIMENSION_CTE + f"""
SELECT Cant_Edad, Fecha_Creacion, Fecha_Modificacion,
       {_swap('Numero_Identificacion', 'dim')} AS Numero_Identificacion,
       {_swap('Tipo_Identificacion_Cd', 'dim')} AS Tipo_Identificacion_Cd,
       {_swap('Email_Txt', 'dim')} AS Email_Txt,
       {_swap('Tipo_Familia_Txt', 'dim')} AS Tipo_Familia_Txt,
       {_swap('Primer_Nombre_Txt', 'dim')} AS Primer_Nombre_Txt,
       {_swap('Nombre_Completo_Txt', 'dim')} AS Nombre_Completo_Txt,
       Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op
FROM dim"""

USER_RATING_CROSSTAB_SQL = USER_DIMENSION_CTE + """
SELECT Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op, count(*) AS users FROM dim GROUP BY 1, 2"""

USER_SIGNUPS_BY_MONTH_SQL = USER_DIMENSION_CTE + """
SELECT CAST(date_trunc('month', Fecha_Creacion) AS DATE) AS month, count(*) AS users,
       count(*) FILTER (WHERE Vpc_Desarrollo_Op <> '-1'
                        AND Vpc_Desarrollo_Op IN (SELECT code FROM lk)) AS rated
FROM dim GROUP BY 1"""

USER_UNMATCHED_RATINGS_SQL = _WITH_LOOKUPS + """,
vals AS (
    SELECT 'Vpc_Desarrollo_Op' AS rating_column, lower(vpc_desarrollo) AS value
    FROM app_users WHERE document IS NOT NULL
    UNION ALL
    SELECT 'Vpc_Fidelizacion_Op', lower(vpc_fidelizacion) FROM app_users WHERE document IS NOT NULL
)
SELECT rating_column, value, count(*) AS users
FROM vals
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lk WHERE lk.label = vals.value)
GROUP BY 1, 2"""

USER_DOCUMENT_DUPLICATES_SQL = """
SELECT document, count(*) AS n_users, min(user_id) AS first_user_id, max(user_id) AS last_user_id
FROM app_users WHERE document IS NOT NULL GROUP BY document HAVING count(*) >= 2"""


def _profile(column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE trim({column}, ' ') = '')" if text else "CAST(0 AS BIGINT)"
    return (f"SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count, "
            f"{blank} AS blank_count, count(DISTINCT {column}) AS distinct_count FROM app_users")


USER_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile(c, False) for c in ("user_id", "age", "created_at", "updated_at")]
    + [_profile(c, True) for c in ("document", "document_type", "email", "family_type", "first_name",
                                   "fullname", "vpc_desarrollo", "vpc_fidelizacion")])

USER_VALIDATION_QUARANTINE_SQL = r"""
WITH checked AS (
    SELECT user_id, list_sort(list_filter([
        CASE WHEN document IS NULL THEN 'missing_document' END,
        CASE WHEN regexp_full_match(document, ' *') THEN 'blank_document' END,
        CASE WHEN regexp_full_match(document, '0+') THEN 'placeholder_document' END,
        CASE WHEN document <> trim(document, ' ') AND trim(document, ' ') <> '' THEN 'padded_document' END,
        CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'bad_age' END,
        CASE WHEN updated_at < created_at THEN 'updated_before_created' END,
        CASE WHEN email IS NOT NULL AND NOT regexp_full_match(trim(email, ' '), '[^@]+@[^@]+\.[^@]+')
             THEN 'bad_email' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM app_users
)
SELECT user_id, reasons FROM checked WHERE len(reasons) > 0"""

USER_DIMENSION_LATEST_SQL = USER_DIMENSION_CTE + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Numero_Identificacion
                                 ORDER BY coalesce(Fecha_Modificacion, Fecha_Creacion) DESC, user_id DESC) AS rn
    FROM dim
)
SELECT user_id, {_DIMENSION_COLUMNS} FROM ranked WHERE rn = 1"""

USER_DIMENSION_HISTORY_SQL = USER_DIMENSION_CTE + """,
records AS (
    SELECT *, coalesce(Fecha_Modificacion, Fecha_Creacion) AS changed,
           (Cant_Edad, Tipo_Identificacion_Cd, Email_Txt, Tipo_Familia_Txt, Primer_Nombre_Txt, Nombre_Completo_Txt,
            Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op) AS state
    FROM dim
    QUALIFY row_number() OVER (PARTITION BY Numero_Identificacion, changed ORDER BY user_id DESC) = 1
),
starts AS (
    SELECT * FROM records
    WINDOW w AS (PARTITION BY Numero_Identificacion ORDER BY changed)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT Numero_Identificacion, changed AS valid_from, lead(changed) OVER w AS valid_to, lead(changed) OVER w IS NULL AS is_current,
       Cant_Edad, Tipo_Identificacion_Cd, Email_Txt, Tipo_Familia_Txt, Primer_Nombre_Txt, Nombre_Completo_Txt,
       Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op
FROM starts WINDOW w AS (PARTITION BY Numero_Identificacion ORDER BY changed)"""

USER_INCREMENTAL_EXTRACT_SQL = USER_DIMENSION_CTE + f"""
SELECT {_DIMENSION_COLUMNS} FROM dim
WHERE coalesce(Fecha_Modificacion, Fecha_Creacion) >= TIMESTAMP '2024-06-15 00:00:00'
  AND coalesce(Fecha_Modificacion, Fecha_Creacion) < TIMESTAMP '2024-06-16 00:00:00'"""

CATALOG_DAILY_DELTA_COUNTS_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """
SELECT CAST(Fecha_Creacion AS DATE) AS day, Grupo_Caracteristica_Id AS group_id, count(*) AS rows
FROM conformed GROUP BY 1, 2"""

CATALOG_GROUP_NAMES_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """,
names AS (
    SELECT Codigo_Caracteristica_Op AS code, Caracteristica_Desc AS label,
           row_number() OVER (PARTITION BY Codigo_Caracteristica_Op
                              ORDER BY Fecha_Creacion DESC, Caracteristica_Desc DESC) AS rn
    FROM conformed
    WHERE Grupo_Caracteristica_Id = 0 AND Caracteristica_Desc IS NOT NULL AND Codigo_Caracteristica_Op IS NOT NULL
)
SELECT m.group_id, m.dataset_name, n.label AS group_name
FROM catalog_manifest m LEFT JOIN names n ON n.rn = 1 AND CAST(m.group_id AS VARCHAR) = n.code"""

CATALOG_ORPHAN_GROUPS_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """,
listed AS (
    SELECT DISTINCT TRY_CAST(Codigo_Caracteristica_Op AS BIGINT) AS group_id FROM conformed
    WHERE Grupo_Caracteristica_Id = 0 AND regexp_full_match(Codigo_Caracteristica_Op, '-?[0-9]+')
)
SELECT group_id, 'no_file' AS kind FROM listed
WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT group_id FROM catalog_manifest)
UNION ALL
SELECT group_id, 'not_listed' FROM catalog_manifest
WHERE group_id <> 0 AND group_id NOT IN (SELECT group_id FROM listed WHERE group_id IS NOT NULL)"""

CATALOG_LABEL_CONFLICTS_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """
SELECT Grupo_Caracteristica_Id AS group_id, Caracteristica_Desc AS label,
       list_sort(list(DISTINCT Codigo_Caracteristica_Op)) AS codes, count(*) AS n_rows
FROM conformed
WHERE Caracteristica_Desc IS NOT NULL AND Codigo_Caracteristica_Op IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT Codigo_Caracteristica_Op) >= 2"""

CATALOG_CODE_CONFLICTS_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """
SELECT Grupo_Caracteristica_Id AS group_id, Codigo_Caracteristica_Op AS code,
       list_sort(list(DISTINCT Caracteristica_Desc)) AS labels,
       CAST(count(DISTINCT Caracteristica_Desc) AS INTEGER) AS n_labels
FROM conformed
WHERE Caracteristica_Desc IS NOT NULL AND Codigo_Caracteristica_Op IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT Caracteristica_Desc) >= 2"""

CATALOG_HISTORY_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """,
per_time AS (
    SELECT group_id, label, changed_at, code FROM (
        SELECT Grupo_Caracteristica_Id AS group_id, Caracteristica_Desc AS label, Fecha_Creacion AS changed_at,
               Codigo_Caracteristica_Op AS code,
               row_number() OVER (
                   PARTITION BY Grupo_Caracteristica_Id, Caracteristica_Desc, Fecha_Creacion
                   ORDER BY CASE WHEN regexp_full_match(Codigo_Caracteristica_Op, '-?[0-9]+') THEN 1 ELSE 0 END DESC,
                            TRY_CAST(Codigo_Caracteristica_Op AS HUGEINT) DESC NULLS LAST,
                            Codigo_Caracteristica_Op DESC) AS rn
        FROM conformed
        WHERE Caracteristica_Desc IS NOT NULL AND Codigo_Caracteristica_Op IS NOT NULL
    ) WHERE rn = 1
),
starts AS (
    SELECT *, lag(code) OVER (PARTITION BY group_id, label ORDER BY changed_at) AS prev FROM per_time
)
SELECT group_id, label, code, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY group_id, label ORDER BY changed_at) AS valid_to,
       lead(changed_at) OVER (PARTITION BY group_id, label ORDER BY changed_at) IS NULL AS is_current
FROM starts WHERE prev IS NULL OR prev <> code"""

CATALOG_WINDOW_DROPS_SQL = "WITH " + _PARSED_LINES.lstrip() + """
SELECT catalog_file, reason, count(*) AS rows FROM (
    SELECT catalog_file,
           CASE WHEN ts IS NULL THEN 'unparsed_date'
                WHEN ts < TIMESTAMP '2020-01-01 00:00:00' THEN 'before_start'
                WHEN ts >= TIMESTAMP '2024-06-17 00:00:00' THEN 'after_as_of' END AS reason
    FROM parsed
) WHERE reason IS NOT NULL GROUP BY 1, 2"""

CATALOG_VALIDATION_QUARANTINE_SQL = "WITH " + _ALL_LINES_PARSED.lstrip() + r""",
checked AS (
    SELECT catalog_file, id, valor, created_at, list_sort(list_filter([
        CASE WHEN group_id IS NULL THEN 'unknown_file' END,
        CASE WHEN id IS NULL OR regexp_replace(id, '^[ \t]+|[ \t]+$', '', 'g') = '' THEN 'missing_label' END,
        CASE WHEN code IS NULL OR NOT regexp_full_match(code, '-?[0-9]+') THEN 'bad_code' END,
        CASE WHEN ts IS NULL THEN 'bad_date' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM parsed
)
SELECT * FROM checked WHERE len(reasons) > 0"""

CATALOG_PASSING_LINES_SQL = CATALOG_VALIDATION_QUARANTINE_SQL.replace(
    "SELECT * FROM checked WHERE len(reasons) > 0",
    "SELECT catalog_file, id, valor, created_at FROM checked WHERE len(reasons) = 0")

LOAD_AUDIT_COUNTS_SQL = "WITH " + _CONFORMED_FULL.lstrip() + """
SELECT m.dataset_name,
       (SELECT count(*) FROM catalog_entries e WHERE e.catalog_file = m.file_name) AS rows_in,
       (SELECT count(*) FROM conformed c WHERE c.catalog_file = m.file_name) AS rows_out,
       (SELECT count(*) FROM catalog_entries e WHERE e.catalog_file = m.file_name)
         - (SELECT count(*) FROM conformed c WHERE c.catalog_file = m.file_name) AS rows_dropped
FROM catalog_manifest m
UNION ALL
SELECT 'UserLayout', count(*), count(document), count(*) - count(document) FROM app_users"""

LOAD_REQUEST_RESOLVE_SQL = """
WITH resolved AS (
    SELECT request_id,
           CASE WHEN load_only_delta = 'yes' THEN 'delta' ELSE 'full' END AS mode,
           CASE WHEN as_of IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE)
                WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(as_of, '%Y-%m-%d') AS DATE) END AS as_of
    FROM load_requests
),
statused AS (
    SELECT *, CASE WHEN as_of IS NULL THEN 'rejected' ELSE 'ok' END AS status FROM resolved
)
SELECT request_id, mode, as_of, status,
       CASE WHEN status = 'ok' THEN
            CASE WHEN mode = 'delta' THEN CAST(as_of - INTERVAL 1 DAY AS TIMESTAMP)
                 ELSE TIMESTAMP '2020-01-01 00:00:00' END END AS window_start,
       CASE WHEN status = 'ok' THEN
            CASE WHEN mode = 'delta' THEN CAST(as_of AS TIMESTAMP)
                 ELSE CAST(as_of + INTERVAL 1 DAY AS TIMESTAMP) END END AS window_end,
       coalesce(status = 'ok' AND EXISTS (
           SELECT 1 FROM statused p
           WHERE p.status = 'ok' AND p.mode = s.mode AND p.as_of = s.as_of AND p.request_id < s.request_id),
           false) AS is_rerun
FROM statused s"""


def _load_counts(conformed_cte: str) -> str:
    return "WITH " + conformed_cte.lstrip() + """
SELECT m.dataset_name, count(c.catalog_file) AS rows_written
FROM catalog_manifest m LEFT JOIN conformed c ON c.catalog_file = m.file_name
GROUP BY m.dataset_name
UNION ALL
SELECT 'UserLayout', count(*) FROM app_users WHERE document IS NOT NULL"""


WAREHOUSE_FULL_LOAD_SQL = _load_counts(_CONFORMED_FULL)
WAREHOUSE_DELTA_LOAD_SQL = _load_counts(_CONFORMED_DELTA)

USER_DIMENSION_EXPORT_SQL = """
SELECT 'UserLayout' AS dataset_name, count(*) AS rows_written FROM app_users WHERE document IS NOT NULL"""

CATALOG_BACKFILL_DAYS_SQL = "WITH " + _conformed("2024-06-01 00:00:00", "2024-07-01 00:00:00").lstrip() + """,
days AS (SELECT CAST(d AS DATE) AS load_day
         FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) g(d))
SELECT days.load_day, m.dataset_name,
       (SELECT count(*) FROM conformed c
        WHERE c.catalog_file = m.file_name AND CAST(c.Fecha_Creacion AS DATE) = days.load_day) AS rows_written
FROM days, catalog_manifest m"""

# Query name -> statement, for the jobs of :mod:`dimloom.plans.table_jobs`.
EXPECTED_SQL = {
    "user_extract": USER_EXTRACT_SQL,
    "user_rename": USER_RENAME_SQL,
    "lowercase_columns": LOWERCASE_COLUMNS_SQL,
    "fill_null_sentinel": FILL_NULL_SENTINEL_SQL,
    "date_range_filter": DATE_RANGE_FILTER_SQL,
    "delta_window_filter": DELTA_WINDOW_FILTER_SQL,
    "full_window_filter": FULL_WINDOW_FILTER_SQL,
    "extract_row_count": EXTRACT_ROW_COUNT_SQL,
    "parse_timestamp": PARSE_TIMESTAMP_SQL,
    "code_to_string": CODE_TO_STRING_SQL,
    "audit_column_copy": AUDIT_COLUMN_COPY_SQL,
    "catalog_rename": CATALOG_RENAME_SQL,
    "catalog_group_tag": CATALOG_GROUP_TAG_SQL,
    "lookup_build": LOOKUP_BUILD_SQL,
    "lookup_build_all_groups": LOOKUP_BUILD_ALL_GROUPS_SQL,
    "lookup_recode": LOOKUP_RECODE_SQL,
    "lookup_recode_all_strings": LOOKUP_RECODE_ALL_STRINGS_SQL,
    "user_dimension": USER_DIMENSION_SQL,
    "user_dimension_all_strings": USER_DIMENSION_ALL_STRINGS_SQL,
    "user_rating_crosstab": USER_RATING_CROSSTAB_SQL,
    "user_signups_by_month": USER_SIGNUPS_BY_MONTH_SQL,
    "user_unmatched_ratings": USER_UNMATCHED_RATINGS_SQL,
    "user_document_duplicates": USER_DOCUMENT_DUPLICATES_SQL,
    "user_column_profile": USER_COLUMN_PROFILE_SQL,
    "user_validation_quarantine": USER_VALIDATION_QUARANTINE_SQL,
    "user_dimension_latest": USER_DIMENSION_LATEST_SQL,
    "user_dimension_history": USER_DIMENSION_HISTORY_SQL,
    "user_incremental_extract": USER_INCREMENTAL_EXTRACT_SQL,
    "catalog_daily_delta_counts": CATALOG_DAILY_DELTA_COUNTS_SQL,
    "catalog_group_names": CATALOG_GROUP_NAMES_SQL,
    "catalog_orphan_groups": CATALOG_ORPHAN_GROUPS_SQL,
    "catalog_label_conflicts": CATALOG_LABEL_CONFLICTS_SQL,
    "catalog_code_conflicts": CATALOG_CODE_CONFLICTS_SQL,
    "catalog_history": CATALOG_HISTORY_SQL,
    "catalog_window_drops": CATALOG_WINDOW_DROPS_SQL,
    "catalog_validation_quarantine": CATALOG_VALIDATION_QUARANTINE_SQL,
    "load_audit_counts": LOAD_AUDIT_COUNTS_SQL,
    "load_request_resolve": LOAD_REQUEST_RESOLVE_SQL,
    "warehouse_full_load": WAREHOUSE_FULL_LOAD_SQL,
    "warehouse_delta_load": WAREHOUSE_DELTA_LOAD_SQL,
    "user_dimension_export": USER_DIMENSION_EXPORT_SQL,
    "catalog_backfill_days": CATALOG_BACKFILL_DAYS_SQL,
}

# Household type recoded through the family-relationship catalog (group 15).
USER_RECODE_OTHER_CATALOGS_SQL = USER_DIMENSION_CTE + """,
fam AS (SELECT label, code FROM lookups WHERE group_id = 15)
SELECT dim.user_id, Cant_Edad, Fecha_Creacion, Fecha_Modificacion, Numero_Identificacion, Tipo_Identificacion_Cd,
       Email_Txt, coalesce(fam.code, Tipo_Familia_Txt) AS Tipo_Familia_Txt, Primer_Nombre_Txt, Nombre_Completo_Txt,
       Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op
FROM dim LEFT JOIN fam ON dim.Tipo_Familia_Txt = fam.label"""

# Age bands of the age catalog (group 16), cut so that a shared age goes to the band that
# starts later, attached to every dimension row.
USER_AGE_BAND_SQL = USER_DIMENSION_CTE + r""",
labelled AS (SELECT label AS age_band, code AS age_band_code, lower(label) AS l FROM lookups WHERE group_id = 16),
ranged AS (
    SELECT age_band, age_band_code,
           CASE WHEN regexp_full_match(l, '\s*(\d+)\s*-\s*(\d+)\s*') THEN CAST(regexp_extract(l, '(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(l, '\s*(\d+)\s*(\+|o m[aá]s|or more)\s*')
                THEN CAST(regexp_extract(l, '(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(l, '\s*(menor de|under)\s*(\d+)\s*') THEN 0 END AS lo,
           CASE WHEN regexp_full_match(l, '\s*(\d+)\s*-\s*(\d+)\s*')
                THEN CAST(regexp_extract(l, '-\s*(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(l, '\s*(menor de|under)\s*(\d+)\s*')
                THEN CAST(regexp_extract(l, '(\d+)', 1) AS INTEGER) - 1 END AS hi
    FROM labelled
),
bands AS (
    SELECT age, age_band, age_band_code FROM (
        SELECT age, age_band, age_band_code,
               row_number() OVER (PARTITION BY age ORDER BY lo DESC, age_band_code DESC, age_band DESC) AS rn
        FROM (SELECT DISTINCT Cant_Edad AS age FROM dim) JOIN ranged ON age >= lo AND (hi IS NULL OR age <= hi)
    ) WHERE rn = 1
)
SELECT dim.user_id, Cant_Edad, Fecha_Creacion, Fecha_Modificacion, Numero_Identificacion, Tipo_Identificacion_Cd,
       Email_Txt, Tipo_Familia_Txt, Primer_Nombre_Txt, Nombre_Completo_Txt, Vpc_Desarrollo_Op, Vpc_Fidelizacion_Op,
       bands.age_band, bands.age_band_code
FROM dim LEFT JOIN bands ON dim.Cant_Edad = bands.age"""

USER_DIMENSION_DELTA_EXPORT_SQL = """
SELECT 'UserChanges' AS dataset_name, count(*) AS rows_written FROM app_users
WHERE document IS NOT NULL AND coalesce(updated_at, created_at) >= TIMESTAMP '2024-06-15'
  AND coalesce(updated_at, created_at) < TIMESTAMP '2024-06-16'"""

EXPECTED_SQL["user_recode_other_catalogs"] = USER_RECODE_OTHER_CATALOGS_SQL
EXPECTED_SQL["user_age_band"] = USER_AGE_BAND_SQL
EXPECTED_SQL["user_dimension_delta_export"] = USER_DIMENSION_DELTA_EXPORT_SQL
EXPECTED_SQL["catalog_passing_lines"] = CATALOG_PASSING_LINES_SQL

# Every pair of entry time and load that carried it, cut to the earliest request.
CATALOG_LOAD_LAG_SQL = "WITH " + _PARSED_LINES.lstrip() + """,
entries AS (SELECT group_id, ts AS entry_time, count(*) AS n FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2),
requested AS (
    SELECT request_id, timezone('UTC', requested_at) AS asked_at, coalesce(load_only_delta = 'yes', false) AS delta,
           CASE WHEN as_of IS NULL THEN CAST(timezone('UTC', requested_at) AS DATE)
                WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(as_of, '%Y-%m-%d') AS DATE) END AS day
    FROM load_requests
),
carried AS (
    SELECT e.*, r.request_id, r.asked_at,
           row_number() OVER (PARTITION BY e.group_id, e.entry_time ORDER BY r.asked_at, r.request_id) AS rn
    FROM entries e LEFT JOIN requested r
      ON e.entry_time <= r.asked_at
     AND e.entry_time >= CASE WHEN r.delta THEN r.day - INTERVAL 1 DAY ELSE TIMESTAMP '2020-01-01' END
     AND e.entry_time < CASE WHEN r.delta THEN CAST(r.day AS TIMESTAMP) ELSE r.day + INTERVAL 1 DAY END
)
SELECT group_id, entry_time, n AS rows, request_id,
       date_diff('day', CAST(entry_time AS DATE), CAST(asked_at AS DATE)) AS wait_days
FROM carried WHERE rn = 1"""

# The rating lookup of every day on which a user was exported, against the current one.
USER_RATING_REFRESH_SQL = _WITH_LOOKUPS + """,
exported AS (
    SELECT *, CAST(coalesce(updated_at, created_at) AS DATE) + 1 AS load_day FROM app_users
    WHERE document IS NOT NULL AND coalesce(updated_at, created_at) < TIMESTAMP '2024-06-16'
),
asked AS (SELECT load_day, lower(vpc_desarrollo) AS label FROM exported
          UNION SELECT load_day, lower(vpc_fidelizacion) FROM exported),
issued AS (
    SELECT load_day, label, code FROM (
        SELECT a.load_day, a.label, c.Codigo_Caracteristica_Op AS code,
               row_number() OVER (
                   PARTITION BY a.load_day, a.label
                   ORDER BY c.Fecha_Creacion DESC,
                            CASE WHEN regexp_full_match(c.Codigo_Caracteristica_Op, '-?[0-9]+') THEN 1 ELSE 0 END DESC,
                            TRY_CAST(c.Codigo_Caracteristica_Op AS HUGEINT) DESC NULLS LAST,
                            c.Codigo_Caracteristica_Op DESC) AS rn
        FROM asked a JOIN conformed c
          ON c.Caracteristica_Desc = a.label AND c.Fecha_Creacion < CAST(a.load_day + 1 AS TIMESTAMP)
        WHERE c.Grupo_Caracteristica_Id = 10 AND c.Codigo_Caracteristica_Op IS NOT NULL
    ) WHERE rn = 1
),
both_codes AS (
    SELECT u.user_id, u.age AS Cant_Edad, u.created_at AS Fecha_Creacion, u.updated_at AS Fecha_Modificacion,
           u.document AS Numero_Identificacion, u.document_type AS Tipo_Identificacion_Cd,
           u.email AS Email_Txt, u.family_type AS Tipo_Familia_Txt, u.first_name AS Primer_Nombre_Txt,
           u.fullname AS Nombre_Completo_Txt,
           coalesce(d.code, lower(u.vpc_desarrollo), '-1') AS Vpc_Desarrollo_Op,
           coalesce(f.code, lower(u.vpc_fidelizacion), '-1') AS Vpc_Fidelizacion_Op,
           coalesce(di.code, lower(u.vpc_desarrollo), '-1') AS issued_desarrollo,
           coalesce(fi.code, lower(u.vpc_fidelizacion), '-1') AS issued_fidelizacion
    FROM exported u
    LEFT JOIN lk d ON lower(u.vpc_desarrollo) = d.label
    LEFT JOIN lk f ON lower(u.vpc_fidelizacion) = f.label
    LEFT JOIN issued di ON lower(u.vpc_desarrollo) = di.label AND di.load_day = u.load_day
    LEFT JOIN issued fi ON lower(u.vpc_fidelizacion) = fi.label AND fi.load_day = u.load_day
)
SELECT * FROM both_codes
WHERE issued_desarrollo <> Vpc_Desarrollo_Op OR issued_fidelizacion <> Vpc_Fidelizacion_Op"""

EXPECTED_SQL["catalog_load_lag"] = CATALOG_LOAD_LAG_SQL
EXPECTED_SQL["user_rating_refresh"] = USER_RATING_REFRESH_SQL
