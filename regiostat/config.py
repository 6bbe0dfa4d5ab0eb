"""Dataset-specific settings of the model build.

Everything here is a correction or constant that belongs to one release of the
input data, so it is configuration rather than code. The defaults describe the
release the reports were written for; pass another ``ModelConfig`` to rebuild
the model from a different release.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Level:
    """One education level of the level table."""

    level_id: int
    modality: str
    label: str


@dataclass(frozen=True)
class Band:
    """A report band: levels whose label contains ``pattern`` serve ages ``lo``..``hi``."""

    name: str
    pattern: str
    lo: int
    hi: int


# The seven levels of the common modality, in the order of the registry's flag
# columns level_1 .. level_7.
DEFAULT_LEVELS = (
    Level(1, "Común", "Nivel inicial - Jardín maternal"),
    Level(2, "Común", "Nivel inicial - Jardín de infantes"),
    Level(3, "Común", "Primario"),
    Level(4, "Común", "Secundario"),
    Level(5, "Común", "Secundario - INET"),
    Level(6, "Común", "SNU"),
    Level(7, "Común", "SNU - INET"),
)

# Report bands: label substring (case and accents matter) and inclusive ages.
DEFAULT_BANDS = (
    Band("kindergarten", "Jardín", 2, 5),
    Band("primary", "Primario", 6, 11),
    Band("secondary", "Secundario", 12, 17),
    Band("tertiary", "SNU", 18, 21),
)

# Department names in the registry that no catalogue name matches, with the
# department id each one stands for. Compared with the raw text exactly.
DEFAULT_NAME_OVERRIDES = (
    ("GRAL. DEL ÑIRE", 6001),
    ("CNEL. HONDO", 14001),
    ("DR. ALEGRE", 22001),
    ("PTE. DORADO", 38001),
    ("1§ DE PEÑAS", 50001),
    ("ISLAS LEJANAS", 99999),
)

# Retired census department codes and the codes that replaced them.
DEFAULT_CENSUS_REMAP = (
    (86999, 86001),
    (90999, 90001),
    (94999, 94001),
)

# Registry header labels of the descriptive columns, with our column names.
REGISTRY_COLUMNS = (
    ("Cueanexo", "school_id"),
    ("Nombre", "name"),
    ("Sector", "sector"),
    ("Jurisdicción", "province"),
    ("Departamento", "department"),
    ("Ámbito", "setting"),
    ("Domicilio", "address"),
    ("C. P.", "postal_code"),
    ("Código de localidad", "locality_code"),
    ("Localidad", "locality"),
    ("Código de área", "area_code"),
    ("Teléfono", "phone"),
    ("Mail", "email"),
)


@dataclass(frozen=True)
class ModelConfig:
    """Settings of one model build.

    year: the employment year kept in the fact table.
    added_department: (department_id, province_id, name) appended to the catalogue.
    province_aliases: catalogue province names renamed before matching schools.
    name_overrides: raw registry department text mapped to a department id.
    census_remap: retired census codes mapped to current department ids.
    levels, bands: the level table and the report bands over it.
    accent_source, accent_target: the character map of name folding.
    registry_preamble: lines before the registry header in each file.
    header_marker, end_marker: census cells that start a block and end a report.
    census_total_label, census_open_age_suffix: the census block's total line
    (``c1`` equal to the label) and its open-ended age line (``c1`` ending
    with the suffix, as in "100 y más").
    """

    year: int = 2022
    added_department: tuple[int, int, str] = (99999, 94, "ISLAS LEJANAS")
    province_aliases: tuple[tuple[str, str], ...] = (("CAPITAL", "CIUDAD CAPITAL"),)
    name_overrides: tuple[tuple[str, int], ...] = DEFAULT_NAME_OVERRIDES
    census_remap: tuple[tuple[int, int], ...] = DEFAULT_CENSUS_REMAP
    levels: tuple[Level, ...] = DEFAULT_LEVELS
    bands: tuple[Band, ...] = DEFAULT_BANDS
    accent_source: str = "áéíóúÁÉÍÓÚäü"
    accent_target: str = "aeiouAEIOUau"
    registry_preamble: int = 6
    header_marker: str = "#"
    end_marker: str = "RESUMEN"
    census_total_label: str = "Total"
    census_open_age_suffix: str = "y más"
    female_marker: str = "Mujer"
