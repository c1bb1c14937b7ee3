"""DuckDB reference queries used to test the ``rollups`` jobs."""

from hearthlens.plans.features_sql import derived_cte, joined_cte

_TRAIN_DERIVED_CTE = f"WITH {derived_cte('train')}"

JOINED_MEMBERS = (
    f"WITH {joined_cte('train')} SELECT * EXCLUDE (ingreso_persona) FROM train_joined"
)

MEMBER_FLAGS = f"""{_TRAIN_DERIVED_CTE}
SELECT id, orden, age_group, regimen_subsidiado, informal, empleo_precario_jefe, rural FROM train_members"""

LABOUR_VULNERABILITY = f"""{_TRAIN_DERIVED_CTE}
SELECT id, orden, condicion_laboral_fragil, bajo_nivel_educativo, ocupacion_informal, no_cotiza_pension, subempleado,
       vulnerabilidad_laboral
FROM train_derived WHERE p6050 = 1"""

HOUSING_COST_CLEAN = f"{_TRAIN_DERIVED_CTE} SELECT DISTINCT id, raw_cost, costo_vivienda, hacinamiento FROM train_derived"

HOUSEHOLD_DEPENDENCY = f"""{_TRAIN_DERIVED_CTE}
SELECT DISTINCT id, num_ocupados, num_dependientes, tasa_dependencia, num_ocupados <= 0 AS imputed FROM train_derived"""

HOUSEHOLD_EDUCATION_HEALTH = f"{_TRAIN_DERIVED_CTE} SELECT id, median_education, max_educ_hogar, vulnerabilidad FROM train_totals"

HOUSEHOLD_MEMBER_FLAGS = f"""{_TRAIN_DERIVED_CTE}
SELECT id, recibe_primas, recibe_subsidios, ing_nomonet, recibe_remesas, des_duradero, segunda_informal
FROM train_totals"""

HOUSEHOLD_WORK_SHARES = f"{_TRAIN_DERIVED_CTE} SELECT id, num_ocupados, num_informal, prop_informal, int_subempleo FROM train_totals"
