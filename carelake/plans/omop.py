"""The hospital's records in the OMOP common data model (version 5.4), for shared research tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.parsing import parse_date
from carelake.functions.sqltext import day, ts
from carelake.plans.silver import dim_patients, fact_admissions
from carelake.session import work_dir
from carelake.sources.catalog import Target, create_layers, overwrite_table, read_table
from carelake.sources.extracts import read_extract

# Columns of the model's tables, in its order.
MODEL = {
    "person": """person_id bigint, gender_concept_id int, year_of_birth int, month_of_birth int, day_of_birth int,
        birth_datetime timestamp_ntz, race_concept_id int, ethnicity_concept_id int, location_id bigint, provider_id bigint,
        care_site_id bigint, person_source_value string, gender_source_value string, gender_source_concept_id int,
        race_source_value string, race_source_concept_id int, ethnicity_source_value string, ethnicity_source_concept_id int""",
    "observation_period": """observation_period_id bigint, person_id bigint, observation_period_start_date date,
        observation_period_end_date date, period_type_concept_id int""",
    "visit_occurrence": """visit_occurrence_id bigint, person_id bigint, visit_concept_id int, visit_start_date date,
        visit_start_datetime timestamp_ntz, visit_end_date date, visit_end_datetime timestamp_ntz, visit_type_concept_id int,
        provider_id bigint, care_site_id bigint, visit_source_value string, visit_source_concept_id int,
        admitted_from_concept_id int, admitted_from_source_value string, discharged_to_concept_id int,
        discharged_to_source_value string, preceding_visit_occurrence_id bigint""",
    "death": """person_id bigint, death_date date, death_datetime timestamp_ntz, death_type_concept_id int, cause_concept_id int,
        cause_source_value string, cause_source_concept_id int""",
    "condition_occurrence": """condition_occurrence_id bigint, person_id bigint, condition_concept_id int, condition_start_date date,
        condition_start_datetime timestamp_ntz, condition_end_date date, condition_end_datetime timestamp_ntz,
        condition_type_concept_id int, condition_status_concept_id int, stop_reason string, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, condition_source_value string, condition_source_concept_id int,
        condition_status_source_value string""",
    "measurement": """measurement_id bigint, person_id bigint, measurement_concept_id int, measurement_date date,
        measurement_datetime timestamp_ntz, measurement_time string, measurement_type_concept_id int, operator_concept_id int,
        value_as_number double, value_as_concept_id int, unit_concept_id int, range_low double, range_high double,
        provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, measurement_source_value string,
        measurement_source_concept_id int, unit_source_value string, unit_source_concept_id int, value_source_value string,
        measurement_event_id bigint, meas_event_field_concept_id int""",
    "note": """note_id bigint, person_id bigint, note_date date, note_datetime timestamp_ntz, note_type_concept_id int,
        note_class_concept_id int, note_title string, note_text string, encoding_concept_id int, language_concept_id int,
        provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, note_source_value string, note_event_id bigint,
        note_event_field_concept_id int""",
}


def in_model(rows: DataFrame, table: str) -> DataFrame:
    """All columns of a model table. Concepts that ``rows`` lacks are 0 (no vocabulary), other columns null."""
    fields = StructType.fromDDL(MODEL[table]).fields
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(0 if f.name.endswith("_concept_id") else None)).cast(f.dataType).alias(f.name)
        for f in fields])


def persons(patients_dim: DataFrame) -> DataFrame:
    return patients_dim.where("subject_id IS NOT NULL AND dob IS NOT NULL").select(
        F.col("subject_id").alias("person_id"), F.year("dob").alias("year_of_birth"), F.month("dob").alias("month_of_birth"),
        F.dayofmonth("dob").alias("day_of_birth"), F.col("dob").alias("birth_datetime"),
        F.col("subject_id").alias("person_source_value"), F.col("gender").alias("gender_source_value"))


def visits(admissions_fact: DataFrame, person: DataFrame) -> DataFrame:
    """Admissions of known persons with both times in order."""
    return admissions_fact.where("dischtime >= admittime").withColumnRenamed("subject_id", "person_id").join(
        person.select("person_id"), "person_id").select(
        F.col("hadm_id").alias("visit_occurrence_id"), "person_id", F.col("admittime").alias("visit_start_date"),
        F.col("admittime").alias("visit_start_datetime"), F.col("dischtime").alias("visit_end_date"),
        F.col("dischtime").alias("visit_end_datetime"), F.col("admission_type").alias("visit_source_value"),
        F.col("admission_location").alias("admitted_from_source_value"), F.col("discharge_location").alias("discharged_to_source_value"))


def observation_periods(visit: DataFrame) -> DataFrame:
    return visit.groupBy("person_id").agg(
        F.min("visit_start_date").alias("observation_period_start_date"), F.max("visit_end_date").alias("observation_period_end_date"),
    ).withColumn("observation_period_id", F.col("person_id"))


def deaths(patients_dim: DataFrame, person: DataFrame) -> DataFrame:
    dead = patients_dim.where("dod IS NOT NULL").select(F.col("subject_id").alias("person_id"), F.col("dod").alias("death_date"), F.col("dod").alias("death_datetime"))
    return dead.join(person.select("person_id"), "person_id")


def conditions(diagnoses: DataFrame, visit: DataFrame) -> DataFrame:
    """Diagnoses of a visit, given to its person and dated by its start."""
    coded = diagnoses.where(F.col("ICD9_CODE").rlike(r"\S")).select(
        F.col("ROW_ID").alias("condition_occurrence_id"), F.col("HADM_ID").alias("visit_occurrence_id"),
        F.col("ICD9_CODE").alias("condition_source_value"), F.col("SEQ_NUM").alias("condition_status_source_value")).distinct()
    return coded.join(visit.select("visit_occurrence_id", "person_id", F.col("visit_start_date").alias("condition_start_date"),
                                   F.col("visit_start_datetime").alias("condition_start_datetime")), "visit_occurrence_id")


def _of_persons(rows: DataFrame, person: DataFrame, visit: DataFrame) -> DataFrame:
    """Rows of known persons; an admission that is no visit of the person becomes null."""
    known = visit.select("person_id", F.col("visit_occurrence_id").alias("hadm_id"), "visit_occurrence_id")
    return rows.join(person.select("person_id"), "person_id").join(known, ["person_id", "hadm_id"], "left")


def measurements(lab: DataFrame, person: DataFrame, visit: DataFrame) -> DataFrame:
    rows = lab.distinct().select(
        F.col("ROW_ID").alias("measurement_id"), F.col("SUBJECT_ID").alias("person_id"), F.col("HADM_ID").alias("hadm_id"),
        F.col("CHARTTIME").alias("measurement_date"), F.col("CHARTTIME").alias("measurement_datetime"),
        F.date_format("CHARTTIME", "HH:mm:ss").alias("measurement_time"), F.col("VALUENUM").alias("value_as_number"),
        F.col("ITEMID").alias("measurement_source_value"), F.col("VALUEUOM").alias("unit_source_value"), F.col("VALUE").alias("value_source_value"))
    return _of_persons(rows, person, visit)


def notes_of_persons(notes: DataFrame, person: DataFrame, visit: DataFrame) -> DataFrame:
    """Notes with a real chart date that were not marked in error."""
    right = F.coalesce(F.trim("ISERROR") != "1", F.lit(True)) & parse_date("CHARTDATE").isNotNull()
    rows = notes.where(right).dropDuplicates(["ROW_ID"]).select(
        F.col("ROW_ID").alias("note_id"), F.col("SUBJECT_ID").alias("person_id"), F.col("HADM_ID").alias("hadm_id"),
        parse_date("CHARTDATE").alias("note_date"), F.col("CHARTTIME").alias("note_datetime"), F.col("DESCRIPTION").alias("note_title"),
        F.col("TEXT").alias("note_text"), F.col("CATEGORY").alias("note_source_value"))
    return _of_persons(rows, person, visit)


def load_omop(patients_dim: DataFrame, admissions_fact: DataFrame, diagnoses: DataFrame, lab: DataFrame, notes: DataFrame,
              target: Target = Target()) -> DataFrame:
    """Write the seven tables; returns (table, rows, persons) for each, with the distinct persons in it."""
    spark = patients_dim.sparkSession
    create_layers(spark, target, ("omop",))

    def store(rows: DataFrame, table: str) -> DataFrame:
        overwrite_table(in_model(rows, table), target.table("omop", table), target.fmt, target.location("omop", table))
        return read_table(spark, target.table("omop", table))

    person = store(persons(patients_dim), "person")
    visit = store(visits(admissions_fact, person), "visit_occurrence")
    stored = {
        "person": person, "visit_occurrence": visit,
        "observation_period": store(observation_periods(visit), "observation_period"),
        "death": store(deaths(patients_dim, person), "death"),
        "condition_occurrence": store(conditions(diagnoses, visit), "condition_occurrence"),
        "measurement": store(measurements(lab, person, visit), "measurement"),
        "note": store(notes_of_persons(notes, person, visit), "note"),
    }
    counts = [(name, *table.agg(F.count(F.lit(1)), F.count_distinct("person_id")).first()) for name, table in stored.items()]
    return spark.createDataFrame(counts, "table string, rows long, persons long")


def run_load_omop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the raw extracts into new tables of the ``omop`` namespace."""
    raw = {t: read_extract(spark, source_dir, t) for t in ("patients", "admissions", "diagnoses_icd", "labevents", "noteevents")}
    return load_omop(dim_patients(raw["patients"]), fact_admissions(raw["admissions"]), raw["diagnoses_icd"], raw["labevents"],
                     raw["noteevents"], Target(root=work_dir(spark, "omop-tables")))


LOAD_OMOP_SQL = f"""
WITH d AS (SELECT SUBJECT_ID AS p, {day('DOB')} AS dob, {day('DOD')} AS dod FROM patients
           QUALIFY row_number() OVER (PARTITION BY SUBJECT_ID ORDER BY ROW_ID) = 1),
person AS (SELECT * FROM d WHERE p IS NOT NULL AND dob IS NOT NULL),
a AS (SELECT SUBJECT_ID AS p, HADM_ID AS h, {ts('ADMITTIME')} AS low, {ts('DISCHTIME')} AS high FROM admissions
      QUALIFY row_number() OVER (PARTITION BY HADM_ID ORDER BY ROW_ID) = 1),
visit AS (SELECT * FROM a WHERE high >= low AND p IN (SELECT p FROM person)),
t AS (SELECT 'person' AS "table", p FROM person
      UNION ALL SELECT 'visit_occurrence', p FROM visit
      UNION ALL SELECT DISTINCT 'observation_period', p FROM visit
      UNION ALL SELECT 'death', p FROM person WHERE dod IS NOT NULL
      UNION ALL SELECT 'condition_occurrence', visit.p FROM visit JOIN (
          SELECT DISTINCT ROW_ID, HADM_ID FROM diagnoses_icd WHERE trim(ICD9_CODE) <> '') c ON c.HADM_ID = visit.h
      UNION ALL SELECT 'measurement', SUBJECT_ID FROM (SELECT DISTINCT ROW_ID, SUBJECT_ID FROM labevents) WHERE SUBJECT_ID IN (SELECT p FROM person)
      UNION ALL SELECT 'note', SUBJECT_ID FROM (SELECT DISTINCT ROW_ID, SUBJECT_ID FROM noteevents
          WHERE trim(coalesce(ISERROR, '')) <> '1' AND {day('CHARTDATE')} IS NOT NULL) WHERE SUBJECT_ID IN (SELECT p FROM person))
SELECT "table", count(*) AS rows, count(DISTINCT p) AS persons FROM t GROUP BY 1
"""
