"""PII detection and redaction using exact rules, plus a skip-chain conditional random field (CRF) for what they miss."""

from footfall.llm.pii.examples import Example, seed_examples
from footfall.llm.pii.tagging import find_personal_data, fit_tagger, redact

__all__ = ["Example", "find_personal_data", "fit_tagger", "redact", "seed_examples"]
