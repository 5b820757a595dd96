"""Customer classification thresholds and their configuration file loader."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from ebbline.errors import InvalidInputError, MissingInputError, SetupError

# Allowed keys for each section of the configuration file.
SECTIONS = {
    "high_value": ("lifetime_revenue_min", "peak_ttm_share_min"),
    "status": ("active_max", "inactive_max"),
    "segment": (
        "strategic_ttm_min",
        "strategic_tenure_min",
        "strategic_lifetime_min",
        "high_value_ttm_min",
    ),
}


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds. TTM is trailing twelve month revenue; durations are in months."""

    lifetime_revenue_min: float = 1_000_000
    peak_ttm_share_min: float = 0.02
    active_max: int = 6
    inactive_max: int = 18
    strategic_ttm_min: float = 2_000_000
    strategic_tenure_min: int = 36
    strategic_lifetime_min: float = 5_000_000
    high_value_ttm_min: float = 1_000_000

    @classmethod
    def from_sections(
        cls, sections: Mapping[str, Mapping[str, float | None] | None]
    ) -> Thresholds:
        """Parse config sections, using defaults for omitted keys and rejecting unknown ones."""
        overrides = {}
        for section, settings in sections.items():
            if not isinstance(settings, Mapping | None):
                raise InvalidInputError(
                    f"{section} must be one of the sections {list(SECTIONS)}"
                )
            for name, value in (settings or {}).items():
                if name not in SECTIONS.get(section, ()):
                    raise InvalidInputError(f"Unknown threshold: {section}.{name}")
                if not isinstance(value, int | float | None):
                    raise InvalidInputError(
                        f"{section}.{name} must be a number, not {value!r}"
                    )
                if value is not None:
                    overrides[name] = value
        return cls(**overrides)

    @classmethod
    def from_file(cls, path: str | Path) -> Thresholds:
        """Load thresholds from a YAML file structured as in `SECTIONS`."""
        try:
            import yaml
        except ImportError as error:
            raise SetupError(
                "Reading a configuration file needs the PyYAML package."
            ) from error
        if not Path(path).is_file():
            raise MissingInputError(f"Configuration file not found: {path}")
        return cls.from_sections(
            yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )


DEFAULT_THRESHOLDS = Thresholds()
