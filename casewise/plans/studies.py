"""The two studies: what links their modules, what labels them and what their models read.

A study specification is plain data; the master-table jobs, training, scoring and the
streaming query all read it, so a third study needs only a new preset.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Study:
    name: str
    keys: tuple[str, ...]
    label: str
    wanted_features: tuple[str, ...]
    request_fields: tuple[str, ...]
    class_field: str
    model_folder: str
    leaked_features: tuple[str, ...] = ()

    @property
    def excluded(self) -> tuple[str, ...]:
        """Columns of the master that are never features."""
        return (*self.keys, self.label)


PREGNANCY = Study(
    name="pregnancy_risk",
    keys=("CASEID", "MIDX"),
    label="TARGET_RIESGO",
    # Age, marital status, work, partner's education, month of first visit, number of
    # prenatal visits, place of delivery, wealth quintile.
    wanted_features=("V012", "V501", "V714", "V701", "M13", "M14", "M15", "V190"),
    # The scoring form asks for visits, marital status, work, partner's education and month of
    # first visit.
    request_fields=("M14", "V501", "V714", "V701", "M13"),
    class_field="riesgo",
    model_folder="pregnancy_risk_model",
    # The label is defined from M14 and M15, so a model reading them relearns the rule.
    leaked_features=("M14", "M15"),
)

VIOLENCE = Study(
    name="domestic_violence",
    keys=("CASEID",),
    label="TARGET_VIOLENCIA",
    # Marital status, partner's education, work, health-care decisions, partner drinks,
    # area, wealth quintile.
    wanted_features=("V501", "V701", "V714", "V743A", "D113", "V025", "V190"),
    request_fields=("V501", "V701", "V714", "V743A", "D113"),
    class_field="violencia",
    model_folder="domestic_violence_model",
)

STUDIES = (PREGNANCY, VIOLENCE)
STUDY_BY_NAME = {s.name: s for s in STUDIES}

# Every field any scoring form or model of the two studies reads from a request body.
REQUEST_FIELDS = ("M14", "V501", "V714", "V701", "M13", "V743A", "D113", "M15", "V012",
                  "V190", "V025")

# Alert text returned with each decision: yes when the predicted class is 1, else no.
ALERT_YES = "SI"
ALERT_NO = "NO"
PROBABILITY_DECIMALS = 4
