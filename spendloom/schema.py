"""Source field names and the schema of the published table."""

from collections.abc import Sequence
from typing import NamedTuple


class Field(NamedTuple):
    """Mapping from a source field to its published column name and type."""

    source: str
    published: str
    type: str

    @property
    def cell(self) -> str:
        """The field's column name in wide-format tables."""
        return self.source.lower()


# Years covered by the release, fields that appear once per record, and metrics that repeat for each year.
YEARS = ("2018", "2019", "2020", "2021", "2022")
BASE_FIELDS = (
    Field("Brnd_Name", "brand_name", "string"),
    Field("Gnrc_Name", "generic_name", "string"),
    Field("Tot_Mftr", "total_manufacturer", "string"),
    Field("Mftr_Name", "manufacturer_name", "string"),
    Field(
        "CAGR_Avg_Spnd_Per_Dsg_Unt_18_22",
        "cagr_avg_spend_per_dosage_unit_18_22",
        "float",
    ),
    Field(
        "Chg_Avg_Spnd_Per_Dsg_Unt_21_22",
        "change_avg_spend_per_dosage_unit_21_22",
        "float",
    ),
)
METRICS = (
    Field("Tot_Spndng", "total_spending", "float"),
    Field("Tot_Dsg_Unts", "total_dosage_units", "int"),
    Field("Tot_Clms", "total_claims", "int"),
    Field("Tot_Benes", "total_beneficiaries", "int"),
    Field("Avg_Spnd_Per_Dsg_Unt_Wghtd", "avg_spend_per_dosage_unit", "float"),
    Field("Avg_Spnd_Per_Clm", "avg_spend_per_claim", "float"),
    Field("Avg_Spnd_Per_Bene", "avg_spend_per_beneficiary", "float"),
    Field("Outlier_Flag", "outlier_flag", "boolean"),
)
ALL_FIELDS = (*BASE_FIELDS, *METRICS)
GROWTH_FIELDS = tuple(field for field in BASE_FIELDS if field.type != "string")

# The manufacturer name that the source uses for a drug's total across all manufacturers.
OVERALL = "Overall"


def source_names(fields: Sequence[Field]) -> tuple[str, ...]:
    """Return the source names of ``fields``, expanding each metric to one name per year."""
    yearly_names = [
        f"{field.source}_{year}"
        for year in YEARS
        for field in fields
        if field in METRICS
    ]
    return (*(field.source for field in fields if field in BASE_FIELDS), *yearly_names)


SOURCE_FIELD_NAMES = source_names(ALL_FIELDS)
CELLS = tuple(name.lower() for name in SOURCE_FIELD_NAMES)

PUBLISHED_TYPES = {field.published: field.type for field in ALL_FIELDS} | {
    "year": "string"
}
PUBLISHED_COLUMNS = tuple(PUBLISHED_TYPES)
PUBLISHED_SCHEMA = ", ".join(
    f"{name} {type_}" for name, type_ in PUBLISHED_TYPES.items()
)

DRUG = ("brand_name", "generic_name")
PRODUCT = (*DRUG, "manufacturer_name")
PRODUCT_YEAR = (*PRODUCT, "year")

FIELDS = {field.published: field for field in ALL_FIELDS}
NAME_FIELDS = tuple(FIELDS[name] for name in PRODUCT)
SPENDING_FIELDS = (*NAME_FIELDS, FIELDS["total_spending"])
NUMERIC_FIELDS = tuple(
    field for field in FIELDS.values() if field.type in ("float", "int")
)
