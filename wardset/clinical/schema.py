"""Clinical table names, keys and columns dropped by default."""

from wardset.operators.integrity import ForeignKey

SOURCE_TABLES = (
    "icustay_detail",
    "icustays",
    "admissions",
    "d_items",
    "procedureevents",
    "chartevents",
    "cxr_metadata",
    "cxr_findings",
)

# Maps each cohort database table to its raw source table.
DATABASE_TABLES = {
    "patients": "icustay_detail",
    "icustays": "icustays",
    "admissions": "admissions",
    "procedureevents": "procedureevents",
    "d_items": "d_items",
    "chartevents": "chartevents",
    "studies": "cxr_metadata",
    "findings": "cxr_findings",
}

# Maps each key column to the table where it is the primary key. Elsewhere it is a foreign key.
KEY_OWNERS = {
    "subject_id": "patients",
    "hadm_id": "admissions",
    "stay_id": "icustays",
    "orderid": "procedureevents",
    "itemid": "d_items",
    "study_id": "studies",
}

# Foreign keys between the raw tables, which do not include a patients table.
SOURCE_FOREIGN_KEYS = (
    ForeignKey("icustays", "hadm_id", "admissions"),
    ForeignKey("procedureevents", "hadm_id", "admissions"),
    ForeignKey("procedureevents", "stay_id", "icustays"),
    ForeignKey("procedureevents", "itemid", "d_items"),
    ForeignKey("chartevents", "hadm_id", "admissions"),
    ForeignKey("chartevents", "stay_id", "icustays"),
    ForeignKey("chartevents", "itemid", "d_items"),
    ForeignKey("cxr_findings", "study_id", "cxr_metadata"),
)

# Recording time column for each table whose rows may be recorded long after the event.
RECORDING_TIME_COLUMNS = {"procedureevents": "storetime", "chartevents": "storetime"}

# Columns dropped by default because they leak outcomes or have no predictive value.
# Names are matched exactly, so both spellings are listed where exports differ.
DEFAULT_DROP_COLUMNS = {
    "admissions": (
        "admittime",
        "dischtime",
        "deathtime",
        "edouttime",
        "edregtime",
        "hospital_expire_flag",
        "discharge_location",
        "race",
    ),
    "chartevents": ("storetime",),
    "procedureevents": (
        "storetime",
        "endtime",
        "location",
        "location_category",
        "locationcategory",
        "linkorderid",
        "originalamount",
        "originalrate",
    ),
    "d_items": ("abbreviation",),
    "studies": (
        "viewposition",
        "n_rows",
        "n_columns",
        "ViewPosition",
        "Rows",
        "Columns",
    ),
}

# Radiology report labels; each is a column of the findings table.
FINDINGS = (
    "atelectasis",
    "cardiomegaly",
    "consolidation",
    "edema",
    "pleural_effusion",
    "pneumonia",
    "pneumothorax",
    "support_devices",
)

# Item dictionary labels for procedures that count as invasive ventilation.
VENTILATION_LABELS = ("Invasive Ventilation", "Mechanical Ventilation")
