"""Veterinary adverse-event reports: raw JSON → silver tables → star schema.

Silver tables come straight from the raw report text, parsed once into a
variant; typed fields are read with ``try_variant_get`` so quoted numbers
are accepted and junk becomes a default instead of an error.  None of the
silver models shuffles: the per-report choice of one row per ingredient is
made inside the row with array functions.  Dimensions are one partial
aggregate each; facts are projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnflow.functions.casts import parse_number, parse_signed_int
from kilnflow.functions.dates import SENTINEL_DATE, compact_date
from kilnflow.functions.hashing import surrogate_key
from kilnflow.operators.dedupe import extract_dimension

NA = "n/a"
UNKNOWN = "Unknown"

ANIMAL_ATTRS = [
    "age", "age_unit", "breed", "is_crossbred", "female_animal_physiological_status",
    "gender", "reproductive_status", "species", "weight", "weight_unit",
]
# Hash order of the animal key inputs.
ANIMAL_KEY = [
    "age", "age_unit", "species", "breed", "is_crossbred", "female_animal_physiological_status",
    "gender", "reproductive_status", "weight", "weight_unit",
]
RECEIVER_FIELDS = ["city", "country", "organization", "postal_code", "state", "street_address"]
RECEIVER_ATTRS = [f"receiver_{f}" for f in RECEIVER_FIELDS]
DRUG_ATTRS = ["drug_name", "brand_name", "manufacturer_name", "manufacturer_registration"]
DRUG_KEY = ["brand_name", "drug_name", "manufacturer_name", "manufacturer_registration"]
REACTION_ATTRS = ["veddra_term_code", "veddra_term_name", "veddra_version"]

EVENT_COLUMNS = [
    "unique_aer_id_number", "report_id", "animal_id", "receiver_id", "age", "age_unit", "weight",
    "weight_unit", "species", "gender", "breed", "is_crossbred", "female_animal_physiological_status",
    "reproductive_status", *RECEIVER_ATTRS, "onset_date", "original_receive_date",
    "number_of_animals_affected", "number_of_animals_treated", "primary_reporter", "secondary_reporter",
    "serious_ae", "treated_for_ae", "type_of_information", "duration", "duration_unit", "assessed_by",
]
FACT_EVENT_COLUMNS = [c for c in EVENT_COLUMNS if c not in ANIMAL_ATTRS and c not in RECEIVER_ATTRS]
FACT_DRUG_COLUMNS = [
    "unique_aer_id_number", "drug_id", "route", "administered_by", "first_exposure_date",
    "last_exposure_date", "dosage_form", "dose", "dose_unit", "used_according_to_label", "off_label_use",
]
DRUG_COLUMNS = [
    "unique_aer_id_number", "drug_id", "drug_name", "brand_name", "manufacturer_name",
    "manufacturer_registration", "route", "administered_by", "first_exposure_date", "last_exposure_date",
    "dosage_form", "dose", "dose_unit", "used_according_to_label", "off_label_use",
]


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _num(v: Column, path: str) -> Column:
    # Read as text, so that only numbers and quoted numbers count.
    return parse_number(_text(v, path))


def _int(v: Column, path: str) -> Column:
    return parse_signed_int(_text(v, path))


def _or(c: Column, default) -> Column:
    return F.coalesce(c, F.lit(default))


def stg_payload(raw: DataFrame) -> DataFrame:
    """_hash_id, _created_at and the report text parsed as a variant (NULL when invalid)."""
    return raw.select("_hash_id", "_created_at", F.try_parse_json("raw_payload").alias("raw_payload"))


def events(stg: DataFrame) -> DataFrame:
    """One flat row per stored report, with animal and receiver keys."""
    v = F.col("raw_payload")
    breed = F.try_variant_get(v, "$.animal.breed.breed_component", "variant")
    breed_text = F.when(~F.is_variant_null(breed), F.try_variant_get(breed, "$", "string"))
    cols = {
        "unique_aer_id_number": _text(v, "$.unique_aer_id_number"),
        "report_id": _text(v, "$.report_id"),
        "age": _or(_num(v, "$.animal.age.min"), -1.0),
        "age_unit": _or(_text(v, "$.animal.age.unit"), NA),
        "weight": _or(F.round(_num(v, "$.animal.weight.min"), 2), -1.0),
        "weight_unit": _or(_text(v, "$.animal.weight.unit"), NA),
        "species": _or(_text(v, "$.animal.species"), NA),
        "gender": _or(_text(v, "$.animal.gender"), NA),
        "breed": _or(breed_text, NA),
        "is_crossbred": _or(_text(v, "$.animal.breed.is_crossbred"), NA),
        "female_animal_physiological_status": _or(_text(v, "$.animal.female_animal_physiological_status"), UNKNOWN),
        "reproductive_status": _or(_text(v, "$.animal.reproductive_status"), UNKNOWN),
        **{f"receiver_{f}": _or(_text(v, f"$.receiver.{f}"), NA) for f in RECEIVER_FIELDS},
        "onset_date": compact_date(_text(v, "$.onset_date")),
        "original_receive_date": compact_date(_text(v, "$.original_receive_date")),
        "number_of_animals_affected": _or(_int(v, "$.number_of_animals_affected"), -1),
        "number_of_animals_treated": _or(_int(v, "$.number_of_animals_treated"), -1),
        "primary_reporter": _or(_text(v, "$.primary_reporter"), NA),
        "secondary_reporter": _or(_text(v, "$.secondary_reporter"), NA),
        "serious_ae": _or(_text(v, "$.serious_ae"), NA),
        "treated_for_ae": _or(_text(v, "$.treated_for_ae"), NA),
        "type_of_information": _or(_text(v, "$.type_of_information"), NA),
        "duration": _or(_num(v, "$.duration.value"), -1.0),
        "duration_unit": _or(_text(v, "$.duration.unit"), NA),
        "assessed_by": _or(_text(v, "$.health_assessment_prior_to_exposure.assessed_by"), NA),
    }
    flat = stg.select(*[c.alias(n) for n, c in cols.items()])
    flat = flat.withColumn("animal_id", surrogate_key(*[F.col(c) for c in ANIMAL_KEY])).withColumn(
        "receiver_id", surrogate_key(*[F.col(c) for c in RECEIVER_ATTRS])
    )
    return flat.select(*EVENT_COLUMNS)


def _sort_key(c: Column) -> Column:
    # Ascending with missing values last: (is missing, value).
    return F.struct(c.isNull().alias("m"), c.alias("v"))


# Typed view of a report's drug array: every leaf is read as text, so numbers,
# quoted numbers and junk all arrive and are converted (or rejected) below.
DRUG_ARRAY_TYPE = (
    "array<struct<brand_name:string,route:string,administered_by:string,off_label_use:string,"
    "used_according_to_label:string,first_exposure_date:string,last_exposure_date:string,"
    "dosage_form:string,manufacturer:struct<name:string,registration_number:string>,"
    "dose:struct<numerator:string,numerator_unit:string,denominator:string,denominator_unit:string>,"
    "active_ingredients:array<struct<name:string>>>>"
)


def drugs(stg: DataFrame) -> DataFrame:
    """One row per stored report and active ingredient name, with the drug key.

    Every ingredient of every drug is a candidate carrying its drug's fields.
    Within the report, candidates are sorted by the defaulted ingredient name
    and then by the raw fields (missing last), and the first of each name
    survives.  The sort runs inside the row, so no shuffle is needed.
    """
    v = F.col("raw_payload")

    def candidate(d: Column, i: Column) -> Column:
        dose = F.round(
            F.try_divide(parse_number(d["dose"]["numerator"]), parse_number(d["dose"]["denominator"])), 2
        )
        dose_unit = F.concat(d["dose"]["numerator_unit"], F.lit("/"), d["dose"]["denominator_unit"])
        raw = {
            "brand_name": d["brand_name"],
            "drug_name": i["name"],
            "route": d["route"],
            "off_label_use": d["off_label_use"],
            "used_according_to_label": d["used_according_to_label"],
            "first_exposure_date": compact_date(d["first_exposure_date"], sentinel=None),
            "last_exposure_date": compact_date(d["last_exposure_date"], sentinel=None),
            "dosage_form": d["dosage_form"],
            "manufacturer_name": d["manufacturer"]["name"],
            "manufacturer_registration": d["manufacturer"]["registration_number"],
            "dose": dose,
            "dose_unit": dose_unit,
            "administered_by": d["administered_by"],
        }
        return F.struct(
            _or(raw["drug_name"], NA).alias("g"),
            F.struct(*[_sort_key(c).alias(f"k{j}") for j, c in enumerate(raw.values())]).alias("k"),
            F.struct(*[c.alias(n) for n, c in raw.items()]).alias("p"),
        )

    drug_arr = F.try_variant_get(v, "$.drug", DRUG_ARRAY_TYPE)
    cands = F.flatten(
        F.transform(
            F.coalesce(drug_arr, F.array().cast(DRUG_ARRAY_TYPE)),
            lambda d: F.transform(
                F.coalesce(d["active_ingredients"], F.array().cast("array<struct<name:string>>")),
                lambda i: candidate(d, i),
            ),
        )
    )

    def first_of_each(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (F.get(ordered, i - 1).getField("g") != x.getField("g")))

    # As an element of an array, the sorted candidates are computed once and not for every comparison.
    firsts = F.transform(F.array(F.array_sort(cands)), first_of_each)[0]
    rows = stg.select(
        _text(v, "$.unique_aer_id_number").alias("unique_aer_id_number"),
        F.explode(firsts).alias("c"),
    ).select("unique_aer_id_number", "c.p.*")
    sentinel = F.lit(SENTINEL_DATE)
    out = rows.select(
        "unique_aer_id_number",
        *[_or(F.col(c), NA).alias(c) for c in ["drug_name", "brand_name", "manufacturer_name",
                                                "manufacturer_registration", "route", "administered_by"]],
        F.coalesce("first_exposure_date", sentinel).alias("first_exposure_date"),
        F.coalesce("last_exposure_date", sentinel).alias("last_exposure_date"),
        _or(F.col("dosage_form"), NA).alias("dosage_form"),
        _or(F.col("dose"), -1.0).alias("dose"),
        _or(F.col("dose_unit"), NA).alias("dose_unit"),
        _or(F.col("used_according_to_label"), NA).alias("used_according_to_label"),
        _or(F.col("off_label_use"), NA).alias("off_label_use"),
    )
    out = out.withColumn("drug_id", surrogate_key(*[F.col(c) for c in DRUG_KEY]))
    return out.select(*DRUG_COLUMNS)


def reactions(stg: DataFrame) -> DataFrame:
    """One row per reaction entry of each report (repeats kept), with the reaction key."""
    v = F.col("raw_payload")
    rows = stg.select(
        _text(v, "$.unique_aer_id_number").alias("unique_aer_id_number"),
        F.explode(F.try_variant_get(v, "$.reaction", "array<variant>")).alias("r"),
    )
    r = F.col("r")
    out = rows.select(
        "unique_aer_id_number",
        _or(_text(r, "$.accuracy"), NA).alias("accuracy"),
        _or(_int(r, "$.number_of_animals_affected"), -1).alias("number_of_animals_affected"),
        _or(_text(r, "$.veddra_term_code"), NA).alias("veddra_term_code"),
        _or(_text(r, "$.veddra_term_name"), NA).alias("veddra_term_name"),
        _or(_text(r, "$.veddra_version"), NA).alias("veddra_version"),
    )
    out = out.withColumn("reaction_id", surrogate_key(*[F.col(c) for c in REACTION_ATTRS]))
    return out.select(
        "unique_aer_id_number", "reaction_id", "accuracy", "number_of_animals_affected", *REACTION_ATTRS
    )


def outcomes(stg: DataFrame) -> DataFrame:
    """One row per outcome entry of each report, with the outcome key."""
    v = F.col("raw_payload")
    rows = stg.select(
        _text(v, "$.unique_aer_id_number").alias("unique_aer_id_number"),
        F.explode(F.try_variant_get(v, "$.outcome", "array<variant>")).alias("o"),
    )
    o = F.col("o")
    out = rows.select(
        "unique_aer_id_number",
        _or(_text(o, "$.medical_status"), NA).alias("medical_status"),
        _or(_int(o, "$.number_of_animals_affected"), -1).alias("number_of_animals_affected"),
    ).withColumn("outcome_id", surrogate_key(F.col("medical_status")))
    return out.select("unique_aer_id_number", "outcome_id", "medical_status", "number_of_animals_affected")


def dim_case(ev: DataFrame) -> DataFrame:
    """Bridge of product application id to report id, one row per event row."""
    return ev.select("report_id", "unique_aer_id_number")


def dim_animal(ev: DataFrame) -> DataFrame:
    return extract_dimension(ev, "animal_id", ANIMAL_ATTRS)


def dim_receiver(ev: DataFrame) -> DataFrame:
    return extract_dimension(ev, "receiver_id", RECEIVER_ATTRS)


def dim_drug(dr: DataFrame) -> DataFrame:
    return extract_dimension(dr, "drug_id", DRUG_ATTRS)


def dim_outcome(oc: DataFrame) -> DataFrame:
    return extract_dimension(oc, "outcome_id", ["medical_status"])


def dim_reaction(rc: DataFrame) -> DataFrame:
    return extract_dimension(rc, "reaction_id", REACTION_ATTRS)


def fact_event(ev: DataFrame) -> DataFrame:
    return ev.select(*FACT_EVENT_COLUMNS)


def fact_drug(dr: DataFrame) -> DataFrame:
    return dr.select(*FACT_DRUG_COLUMNS)


def fact_outcome(oc: DataFrame) -> DataFrame:
    return oc.select("unique_aer_id_number", "outcome_id", "number_of_animals_affected")


def fact_reaction(rc: DataFrame) -> DataFrame:
    return rc.select("unique_aer_id_number", "reaction_id", "accuracy", "number_of_animals_affected")
