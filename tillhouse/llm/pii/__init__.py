"""PII detection and redaction using validated patterns and a skip-chain CRF."""

from tillhouse.llm.pii.detection import (
    PersonalDataModel,
    find_personal_data,
    fit_personal_data_model,
    redact,
)

__all__ = [
    "PersonalDataModel",
    "find_personal_data",
    "fit_personal_data_model",
    "redact",
]
