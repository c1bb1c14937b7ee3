"""Shared CTEs for the DuckDB reference queries that the tests use to validate the Spark jobs.

They reimplement the features with plain joins and window functions, and share no expressions with the Spark code.
"""

HOUSEHOLD_JOIN_CONDITION = " AND ".join(
    f"h.{key} IS NOT DISTINCT FROM p.{key}"
    for key in ("id", "clase", "dominio", "fex_c", "fex_dpto", "depto")
)
AGE_BAND = """CASE WHEN p6040 < 12 THEN '0-12' WHEN p6040 < 18 THEN '12-18' WHEN p6040 < 24 THEN '18-24'
                   WHEN p6040 < 65 THEN '24-65' WHEN p6040 >= 65 THEN '65+' END"""
HOUSING_COST = "CASE WHEN p5090 = 3 THEN p5140 WHEN p5090 <> 3 THEN p5130 END"

LEARNED_CATEGORY_COLUMNS = """
    clase dominio num_cuartos num_dormitorios tipo_posesion nper npersug depto sexo_jefe educ_jefe actividad_jefe
    regimen_subsidiado informal num_ocupados num_dependientes max_educ_hogar vulnerabilidad num_informal
    recibe_primas recibe_subsidios ing_nomonet recibe_remesas des_duradero empleo_precario_jefe segunda_informal
    condicion_laboral_fragil bajo_nivel_educativo ocupacion_informal no_cotiza_pension subempleado
""".split()


def unpivot_sql(
    table: str, columns: list[str], value_type: str, id_cols_sql: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``(variable, value)`` rows, keeping nulls."""
    values = ", ".join(f"{column}::{value_type}" for column in columns)
    return f"(SELECT {id_cols_sql} unnest({list(columns)}) AS variable, unnest([{values}]) AS value FROM {table})"


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build an expression that rounds a ratio of integers to two decimal places using half-even rounding."""
    quotient = f"(100 * {numerator} // {denominator})"
    twice_remainder = f"2 * (100 * {numerator} % {denominator})"
    round_up = f"({twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1))::INT"
    return f"CASE WHEN {denominator} > 0 THEN ({quotient} + {round_up}) / 100 END"


def joined_cte(split: str) -> str:
    """Build the ``<split>_joined`` CTE: households left-joined to persons."""
    label_expr = "h.pobre" if split == "train" else "NULL::INT AS pobre"
    amount_exprs = ", ".join(
        f"if(isnan({c}), NULL, {c}) AS {c}"
        for c in ("p5100", "p5130", "p5140", "li", "lp")
    )
    return f"""
    {split}_joined AS (
        SELECT h.id, h.clase, h.dominio, h.p5000, h.p5010, h.p5090, h.nper, h.npersug, h.fex_c, h.depto, h.fex_dpto,
               {amount_exprs}, {label_expr}, p.* EXCLUDE (id, clase, dominio, fex_c, fex_dpto, depto)
        FROM {split}_households h LEFT JOIN {split}_persons p ON {HOUSEHOLD_JOIN_CONDITION})"""


def derived_cte(split: str, limits_of: str | None = None) -> str:
    """Build the ``<split>_derived`` CTE: the joined rows with all derived columns.

    Housing cost is cleaned with the quantiles of the ``limits_of`` split, which defaults to ``split``.
    """
    return f"""{joined_cte(split)},
    {split}_members AS (
        SELECT *, {AGE_BAND} AS age_group, {HOUSING_COST} AS raw_cost, nper / nullif(p5010, 0) AS hacinamiento,
            coalesce(p6100 = 3, false)::INT AS regimen_subsidiado,
            coalesce(p6100 = 3 AND p6430 IN (4, 5, 6, 8), false)::INT AS informal,
            coalesce(p6050 = 1 AND (p6590 = 1 OR p6600 = 1 OR (p7040 = 1 AND p7050 IN (6, 7, 8))), false)::INT
                AS empleo_precario_jefe,
            (clase = 2 AND p5090 > 4 AND p6100 = 3)::INT AS rural,
            CASE WHEN p6040 BETWEEN 18 AND 64 THEN 1 END AS adult,
            adult * coalesce(p6240 IN (2, 4, 5), false)::INT AS condicion_laboral_fragil,
            adult * (p6210 < 5)::INT AS bajo_nivel_educativo,
            adult * coalesce(p6430 IN (3, 4, 6, 7), false)::INT AS ocupacion_informal,
            adult * (p6920 = 2)::INT AS no_cotiza_pension,
            adult * (p7090 = 1)::INT AS subempleado
        FROM {split}_joined),
    {split}_totals AS (
        SELECT id, coalesce(sum(oc), 0)::BIGINT AS num_ocupados,
            (coalesce(sum(ina), 0) + coalesce(sum(des), 0) + count(*) FILTER (pet = 0))::BIGINT AS num_dependientes,
            count(*) FILTER (p6430 IN (4, 8)) AS num_informal,
            CASE WHEN num_ocupados > 0 THEN num_ocupados END AS workers,
            num_dependientes / workers AS raw_dependency, num_informal / workers AS raw_informal,
            coalesce(num_informal / workers, 1) AS prop_informal,
            coalesce(count(*) FILTER (p7090 = 1 AND p7110 = 1 AND p7120 = 1) / workers, 1) AS int_subempleo,
            median(p6210::DOUBLE) AS median_education, max(p6210) AS max_educ_hogar,
            (count(*) FILTER (p6090 <> 2 AND (p6100 IS NULL OR p6100 NOT IN (3, 9))) = 0)::INT AS vulnerabilidad,
            (count(*) FILTER (p6545 = 1 OR p6580 = 1) > 0)::INT AS recibe_primas,
            (count(*) FILTER (p6585s1 = 1 OR p6585s2 = 1 OR p6585s3 = 1 OR p6585s4 = 1) > 0)::INT AS recibe_subsidios,
            (count(*) FILTER (p6590 = 1 OR p6600 = 1 OR p6620 = 1) > 0)::INT AS ing_nomonet,
            (count(*) FILTER (p7510s1 = 1 OR p7510s2 = 1 OR p7510s3 = 1) > 0)::INT AS recibe_remesas,
            (count(*) FILTER (p7310 = 2 AND coalesce(p7350, 6) IN (6, 7, 8)) > 0)::INT AS des_duradero,
            (count(*) FILTER (p7040 = 1 AND p7050 IN (6, 7, 8)) > 0)::INT AS segunda_informal,
            coalesce(sum(list_sum([condicion_laboral_fragil, bajo_nivel_educativo, ocupacion_informal,
                no_cotiza_pension, subempleado])) FILTER (p6050 = 1), 0)::BIGINT AS vulnerabilidad_laboral
        FROM {split}_members GROUP BY id),
    {split}_limits AS (
        SELECT quantile_cont(raw_cost, 0.01) AS low, quantile_cont(raw_cost, 0.99) AS high FROM {split}_members),
    {split}_clipped AS (
        SELECT *, CASE WHEN raw_cost < low THEN low WHEN raw_cost > high THEN high ELSE raw_cost END AS clipped
        FROM {split}_members JOIN {split}_totals USING (id), {limits_of or split}_limits),
    {split}_derived AS (
        SELECT *,
            CASE WHEN round(clipped, 9) IN (98, 99) THEN (SELECT median(clipped) FROM {limits_of or split}_clipped)
                 ELSE clipped END AS costo_vivienda,
            coalesce(raw_dependency, (SELECT quantile_cont(raw_dependency, 0.95) FROM {split}_clipped))
                AS tasa_dependencia
        FROM {split}_clipped)"""


def heads_cte(split: str, limits_of: str | None = None) -> str:
    """Build the ``<split>_heads`` CTE: the feature table with its own category levels, plus each head's ``orden``."""
    text_cols = """
        clase pobre regimen_subsidiado informal max_educ_hogar vulnerabilidad num_informal recibe_primas
        recibe_subsidios ing_nomonet recibe_remesas des_duradero empleo_precario_jefe segunda_informal
        condicion_laboral_fragil bajo_nivel_educativo ocupacion_informal no_cotiza_pension subempleado
    """.split()
    return f"""{derived_cte(split, limits_of)},
    {split}_unmerged AS (
        SELECT id, orden, dominio, li, lp, fex_c, depto, fex_dpto, hacinamiento, costo_vivienda, tasa_dependencia,
            median_education, prop_informal, int_subempleo, rural, vulnerabilidad_laboral,
            p5090::TEXT AS tipo_posesion, p6020::TEXT AS sexo_jefe, age_group AS edad_jefe, p6210::TEXT AS educ_jefe,
            p6240::TEXT AS actividad_jefe, {", ".join(f"{name}::TEXT AS {name}" for name in text_cols)},
            map(['num_cuartos', 'num_dormitorios', 'nper', 'npersug', 'num_ocupados', 'num_dependientes'],
                [p5000, p5010, nper, npersug, num_ocupados, num_dependientes]) AS unmerged,
            if(p5000 BETWEEN 11 AND 16 OR p5000 IN (18, 43, 98), 'mas_de_10', p5000::TEXT) AS num_cuartos,
            if(p5010 IN (9, 15), 'mas_de_8', p5010::TEXT) AS num_dormitorios,
            if(nper BETWEEN 17 AND 22 OR nper = 28, 'mas_de_16', nper::TEXT) AS nper,
            if(npersug BETWEEN 17 AND 22 OR npersug = 28, 'mas_de_16', npersug::TEXT) AS npersug,
            if(num_ocupados IN (9, 10, 11, 14), 'mas_de_8', num_ocupados::TEXT) AS num_ocupados,
            if(num_dependientes BETWEEN 9 AND 12, 'mas_de_8', num_dependientes::TEXT) AS num_dependientes
        FROM {split}_derived WHERE p6050 = 1),
    {split}_heads AS (SELECT * EXCLUDE (unmerged) FROM {split}_unmerged)"""


def aligned_cte(split: str, limits_of: str | None = None) -> str:
    """Build the ``<split>_aligned`` (heads aligned to training levels) and ``<split>_input`` (scoring input) CTEs."""
    aligned_exprs = ", ".join(
        f"CASE WHEN {c} IN (SELECT {c} FROM train_heads) THEN {c} END AS {c}"
        for c in LEARNED_CATEGORY_COLUMNS
    )
    return f"""{heads_cte(split, limits_of)},
    {split}_aligned AS (SELECT * REPLACE ({aligned_exprs}) FROM {split}_heads),
    {split}_input AS (
        SELECT * REPLACE (NULL::INT AS pobre, coalesce(actividad_jefe, '6') AS actividad_jefe,
                          coalesce(num_ocupados, 'mas_de_8') AS num_ocupados)
        FROM {split}_aligned QUALIFY row_number() OVER (PARTITION BY id ORDER BY orden) = 1)"""


TRAIN_CTES = f"""{heads_cte("train")},
    train_input AS (
        SELECT * REPLACE (pobre::INT AS pobre, coalesce(actividad_jefe, '6') AS actividad_jefe)
        FROM train_heads WHERE pobre IN ('0', '1') QUALIFY row_number() OVER (PARTITION BY id ORDER BY orden) = 1),
    levels AS (
        SELECT variable AS feature, value AS level, count(*) AS n,
            row_number() OVER (PARTITION BY variable ORDER BY
                min(CASE WHEN variable NOT IN ('dominio', 'depto')
                         THEN coalesce(unmerged[variable], try_cast(value AS BIGINT)) END), value)::INT AS position
        FROM {unpivot_sql("train_unmerged", [*LEARNED_CATEGORY_COLUMNS, "pobre"], "TEXT", "unmerged,")}
        WHERE value IS NOT NULL GROUP BY variable, value
        UNION ALL
        SELECT 'edad_jefe', band, (SELECT count(*) FROM train_heads WHERE edad_jefe = band), position
        FROM (VALUES ('0-12', 1), ('12-18', 2), ('18-24', 3), ('24-65', 4), ('65+', 5)) bands(band, position))"""

BOTH_SPLITS_CTES = f"""{TRAIN_CTES}, {aligned_cte("test")},
    both_tables AS (SELECT 'train' AS split, * FROM train_heads UNION ALL SELECT 'test', * FROM test_aligned),
    both_inputs AS (SELECT 'train' AS split, * FROM train_input UNION ALL SELECT 'test', * FROM test_input)"""
