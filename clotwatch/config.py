"""Run configuration of the screening.

Every literal that a site may want to change lives here: the run date, the
service area of the visit features, the three text lookups behind race and
provider site, the contraindicated drug names and the calculator link base.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from types import MappingProxyType
from typing import Mapping

# Extract date of the bundled oncology tables; the default run date.
EXTRACT_DATE = date(2026, 6, 15)

# Generic-name fragments that mark a drug as contraindicated with the
# screening's treatment, as the screening spells them (DARALUTEMIDE included).
CONTRAINDICATED_NAMES = (
    "DARALUTEMIDE",
    "REGORAFENIB",
    "CABOZANTINIB",
    "SOFOSBUVIR",
    "VELPATASVIR",
    "VOXILAPREVIR",
)


def _frozen(m: Mapping[str, str] | None) -> Mapping[str, str]:
    return MappingProxyType({str(k).strip().upper(): v for k, v in (m or {}).items()})


@dataclass(frozen=True)
class ScreeningConfig:
    """Parameters of one screening run.

    as_of           the run date; it is also every plan's index date.
    service_area    service area id of the visits that count.
    country_race    upper-case country of origin -> race label (may be empty).
    language_race   upper-case preferred language -> race label (may be empty).
    location_group  upper-case provider location -> site group (may be empty);
                    unmapped locations become 'other'.
    link_base       prefix of the risk calculator link.
    pseudonym_secret  secret behind the pseudonyms of research extracts; the
                    jobs that need it fail without. Keep it out of code.
    """

    as_of: date = EXTRACT_DATE
    service_area: str = "10"
    country_race: Mapping[str, str] = field(default_factory=dict)
    language_race: Mapping[str, str] = field(default_factory=dict)
    location_group: Mapping[str, str] = field(default_factory=dict)
    contraindicated_names: tuple[str, ...] = CONTRAINDICATED_NAMES
    link_base: str = "https://vte-risk-calculator.example/en?"
    pseudonym_secret: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "country_race", _frozen(self.country_race))
        object.__setattr__(self, "language_race", _frozen(self.language_race))
        object.__setattr__(self, "location_group", _frozen(self.location_group))
