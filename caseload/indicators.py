"""Indicator and age band names from the source data, and the measure columns derived from them."""

CASES = "confirmed cases"
DEATHS = "deaths"
HOSPITAL_OCCUPANCY = "Daily hospital occupancy"
ICU_OCCUPANCY = "Daily ICU occupancy"
HOSPITAL_ADMISSIONS = "Weekly new hospital admissions per 100k"
ICU_ADMISSIONS = "Weekly new ICU admissions per 100k"

# Each dict maps a wide-table column to its source indicator.
CASE_MEASURES = {"cases_count": CASES, "deaths_count": DEATHS}
OCCUPANCY_MEASURES = {
    "hospital_occupancy_count": HOSPITAL_OCCUPANCY,
    "icu_occupancy_count": ICU_OCCUPANCY,
}
# These columns hold admission rates. The names are kept because consumers already query them.
ADMISSION_MEASURES = {
    "new_hospital_occupancy_count": HOSPITAL_ADMISSIONS,
    "new_ICU_occupancy_count": ICU_ADMISSIONS,
}
AGE_BANDS = {
    "age_group_0_14": "PC_Y0_14",
    "age_group_15_24": "PC_Y15_24",
    "age_group_25_49": "PC_Y25_49",
    "age_group_50_64": "PC_Y50_64",
    "age_group_65_79": "PC_Y65_79",
    "age_group_80_max": "PC_Y80_MAX",
}

WEEKLY_INDICATORS = tuple(ADMISSION_MEASURES.values())
