"""Generate a small, fully synthetic hospital dataset with the edge cases its schemas allow.

Timestamps fall on a coarse grid with microsecond jitter, so ties and exact window boundaries are
common. Stays cover pre-1970 dates, a daylight-saving gap and the far future.
"""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.pictures import make_noise_image, png_bytes
from wardset.clinical.schema import FINDINGS

NAN = math.nan

_BASE_TIMES = (
    datetime(1969, 12, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2150, 1, 1),
)
_ITEM_LABELS = [
    "Invasive Ventilation",
    "Mechanical Ventilation",
    "invasive ventilation",
    "Invasive Ventilation ",
    None,
    "Scan",
    "Scan",
    *(f"Line {index}" for index in range(11)),
]
_ITEM_IDS = [900 - 7 * index for index in range(len(_ITEM_LABELS))]
_CHART_VALUES = [
    ("98.6", 98.6),
    ("80.0", 80.0),
    ("80", 80.0),
    ("7.40", 7.4),
    (" 37.5\t", 37.5),
    ("1.0E7", 1e7),
    ("10000000.0", 1e7),
    ("1e-05", 1e-5),
    ("0.30000000000000004", 0.1 + 0.2),
    ("0.3", 0.1 + 0.2),
    ("-0.0", 0.0),
    ("inf", math.inf),
    ("1e999", math.inf),
    ("nan", NAN),
    ("98.6F", 98.6),
    ("８０", 80.0),
    ("", None),
    ("sleeping\nwell", None),
    (None, 40.0),
]
_TIMESTAMP_STRINGS = [
    "2150-01-01 10:00:00",
    " 2024-03-10T02:30:00.250 ",
    "2150-01-01",
    "2150-02-30 10:00:00",
    "2150-01-01 25:00:00",
    "now",
    "",
    None,
]
_FINDING_CODES = (1.0, -1.0, 0.0, 0.0, 2.0, NAN, None, None)
_INT32_COLUMNS = {"isopenbag", "warning", "n_rows", "n_columns", "hospital_expire_flag"}


def write_hospital_tables(
    output_dir: Path, n_patients: int = 45, seed: int = 1
) -> None:
    """Write each raw table to ``output_dir`` as ``NAME.parquet``."""
    generator = _HospitalDataGenerator(seed)
    for index in range(n_patients):
        generator.add_patient(subject_id=index * 7 - 3, start=_BASE_TIMES[index % 3])
    for name, rows in generator.rows.items():
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        pq.write_table(
            table.cast(pa.schema(map(_downcast_field, table.schema))),
            output_dir / f"{name}.parquet",
        )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_image_path(image) -> str:
    subject_id = image["subject_id"]
    return f"files/p{str(subject_id)[:2]}/p{subject_id}/s{image['study_id']}/{image['dicom_id']}.jpg"


def _downcast_field(field: pa.Field) -> pa.Field:
    if field.name == "image_embedding":
        return field.with_type(pa.list_(pa.float32()))
    return field.with_type(pa.int32()) if field.name in _INT32_COLUMNS else field


class _HospitalDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rows = defaultdict(list)
        self.ids = iter(self.random.sample(range(1000, 10**10), 50_000))
        self.stays, self.studies = [], []
        for item_id, label in zip(_ITEM_IDS, _ITEM_LABELS):
            self.add(
                "d_items",
                itemid=item_id,
                label=label,
                abbreviation="X",
                lownormalvalue=1.0,
            )

    def add(self, name: str, copies: int = 1, **row) -> None:
        self.rows[name].extend([row] * copies)

    def pick(self, *options):
        return self.random.choice(options)

    def usually(self, value, *edge_cases):
        return value if self.random.random() < 0.9 else self.pick(*edge_cases)

    def time_after(self, start: datetime) -> datetime:
        return start + timedelta(hours=6 * self.pick(*range(-2, 12), 28, 29, 40))

    def add_patient(self, subject_id: int, start: datetime) -> None:
        for stay_seq in range(1, self.pick(2, 2, 3)):
            keys = {
                "subject_id": subject_id,
                "hadm_id": next(self.ids),
                "stay_id": next(self.ids),
            }
            self.stays.append(keys)
            self.add_stay(keys, start, self.usually(stay_seq, 1))
            for _ in range(12):
                self.add_events(keys, start)
        for _ in range(self.usually(5, 0)):
            self.add_study(subject_id, self.time_after(start))

    def add_stay(self, keys: dict, start: datetime, stay_seq: int) -> None:
        stay_hours = self.usually(self.pick(48, 130), 20, 30, 36, 240)
        for _ in range(self.pick(1, 1, 2)):
            end = start + timedelta(hours=stay_hours, seconds=self.pick(0, 1))
            self.add(
                "icustay_detail",
                copies=self.usually(1, 2),
                subject_id=keys["subject_id"],
                hadm_id=self.usually(keys["hadm_id"], None, self.stays[0]["hadm_id"]),
                stay_id=self.usually(keys["stay_id"], None),
                gender=self.pick("F", "M", None),
                race=self.pick("white", "Unknown", "é", None),
                admission_age=self.usually(
                    self.pick(40.5, 70.49), 14.6, 15.0, NAN, None
                ),
                hospstay_seq=stay_seq,
                icustay_seq=self.usually(1, 2),
                los_icu=self.usually(stay_hours / 24, 1.5, 0.2, NAN, None),
                icu_intime=start + timedelta(seconds=self.pick(0, 0.9)),
                icu_outtime=self.usually(end, None),
            )
        self.add(
            "icustays",
            copies=self.usually(1, 0),
            **keys,
            first_careunit=self.pick("Heart", "Trauma", None),
            intime=self.usually(start, None),
            outtime=self.usually(start + timedelta(hours=stay_hours), None),
        )
        self.add(
            "admissions",
            copies=self.usually(1, 0),
            hadm_id=keys["hadm_id"],
            subject_id=keys["subject_id"],
            admittime=start,
            dischtime=self.time_after(start),
            deathtime=self.pick(start, None),
            admission_type="urgent",
            admission_location=self.pick(" Référé", None),
            insurance=self.pick("public", None),
            marital_status=self.pick("", "single"),
            race="white",
            edregtime=self.pick(*_TIMESTAMP_STRINGS),
            edouttime=self.pick(*_TIMESTAMP_STRINGS),
            hospital_expire_flag=self.pick(0, 1, None),
        )

    def add_events(self, keys: dict, start: datetime) -> None:
        other_stay = self.pick(*self.stays)
        event = {
            "subject_id": keys["subject_id"],
            "hadm_id": self.usually(keys["hadm_id"], other_stay["hadm_id"], None),
            "stay_id": self.usually(keys["stay_id"], other_stay["stay_id"], None),
            "caregiver_id": self.pick(7, None),
            "itemid": self.usually(self.pick(*_ITEM_IDS, *_ITEM_IDS[:2]), 999),
        }
        event_time = self.usually(
            self.time_after(start) + timedelta(microseconds=self.pick(0, 1)), None
        )
        self.add(
            "procedureevents",
            orderid=next(self.ids),
            **event,
            starttime=event_time,
            endtime=self.usually(self.time_after(start), None),
            storetime=event_time
            and self.usually(event_time + timedelta(minutes=self.pick(30, 31)), None),
            value=self.pick(1.0, NAN, None),
            valueuom=self.pick("min", None),
            location=self.pick("arm", None),
            locationcategory="limb",
            linkorderid=self.pick(1, None),
            isopenbag=self.pick(0, 1, None),
            statusdescription="finished",
            originalamount=self.pick(1.0, NAN, None),
            originalrate=0.0,
        )
        text_value, numeric_value = self.pick(*_CHART_VALUES)
        self.add(
            "chartevents",
            copies=self.usually(1, 3),
            **event,
            charttime=self.usually(
                event_time, datetime(2152, 1, 1), datetime(2158, 1, 1)
            ),
            storetime=event_time,
            value=text_value,
            valuenum=numeric_value,
            valueuom=self.pick("mmHg", "°C", "mmhg", None),
            warning=self.pick(0, 0, 1, None),
        )

    def add_study(self, subject_id: int, study_time: datetime) -> None:
        study_id = next(self.ids)
        self.studies.append(study_id)
        for _ in range(self.usually(self.pick(1, 1, 2), 0)):
            self.add_image(
                self.usually(subject_id, self.stays[0]["subject_id"]),
                study_id,
                study_time,
            )
        for _ in range(self.usually(1, 0, 2)):
            codes = {name: self.pick(*_FINDING_CODES) for name in FINDINGS}
            finding_subject_id = self.usually(
                subject_id, self.pick(*self.stays)["subject_id"]
            )
            copies = self.usually(1, 2)
            self.add(
                "cxr_findings",
                copies,
                study_id=study_id,
                subject_id=finding_subject_id,
                **codes,
            )
        embedding = self.usually(
            [self.random.randint(-8, 8) / 4 for _ in range(1024)], [0.0] * 1024
        )
        self.add(
            "embedding_cache",
            self.pick(0, 1),
            study_id=study_id,
            image_embedding=embedding,
        )
        for model in ("first", "second"):
            length = self.pick(3, 20)
            ranked_items = [
                self.usually(self.random.randrange(20), None) for _ in range(length)
            ]
            self.add(
                "model_predictions",
                copies=self.usually(1, 0),
                study_id=study_id,
                model_name=model,
                ventilation_score=self.usually(
                    self.pick(0.0, 0.5, 0.75, 1.0), NAN, None
                ),
                pneumonia_score=self.usually(
                    0.5 + self.random.random() * 1e-7, 0.5, NAN, None
                ),
                ranked_items=self.usually(ranked_items, [], None),
            )

    def add_image(self, subject_id: int, study_id: int, study_time: datetime) -> None:
        image = {
            "dicom_id": f"{next(self.ids):x}",
            "subject_id": subject_id,
            "study_id": study_id,
        }
        time_hhmmss = float(study_time.strftime("%H%M%S")) + self.pick(
            0, 0, 0.25, -0.25
        )
        self.add(
            "cxr_metadata",
            **image,
            exam_description=self.pick("chest", None),
            viewposition="AP",
            n_rows=self.pick(5, None),
            n_columns=5,
            studydate=self.usually(
                int(study_time.strftime("%Y%m%d")), 21500230, 2150011, None
            ),
            studytime=self.usually(
                time_hhmmss, 235959.75, 507.5, 106000.0, -1.0, 1e300, NAN, None
            ),
        )
        shape = self.pick(3, 5, 8), self.pick(4, 5), self.pick(1, 3, 4)
        content = png_bytes(make_noise_image(*shape, seed=study_id))
        self.add(
            "cxr_files",
            copies=self.usually(1, 0),
            path=self.usually(
                get_image_path(image), get_image_path(image).replace(".jpg", ".JPG")
            ),
            content=self.usually(content, content[:60], b"", b"not an image"),
            modified_at=study_time,
        )
