"""Table names, file headers and column types of the four yearly datasets.

The schemas allow extra columns. Undeclared columns are passed through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "string"
ID = "bigint"
YEAR = "int"
TIMESTAMP = "timestamp_ntz"
MEASURE = "decimal(28,10)"
TOTAL = "decimal(38,10)"

# Metadata columns that ingestion prepends to the source columns of every row.
INGESTION_COLUMNS = {"seq": ID, "source_year": YEAR, "received_at": TIMESTAMP}

FETCH_TABLE = "landing_files"
FETCH_SCHEMA = (
    "file_id bigint, feed_id bigint, file_name string, http_status int, "
    "fetched_at timestamp_ntz, content binary"
)

BERTHING_FACT = "fato_atracacao"
CARGO_FACT = "fato_carga"

# The ID and measure columns used to audit each fact table.
FACT_IDS = {BERTHING_FACT: "idatracacao", CARGO_FACT: "idcarga"}
FACT_MEASURES = {BERTHING_FACT: "tatracado", CARGO_FACT: "peso_liquido"}


@dataclass(frozen=True)
class Field:
    """A source column. ``required`` marks the columns needed to build the fact tables."""

    name: str
    header: str
    type: str = TEXT
    required: bool = False

    @property
    def raw_type(self) -> str:
        """The column type in the raw tables, where measures are still decimal-comma strings."""
        return TEXT if self.type == MEASURE else self.type


@dataclass(frozen=True)
class Dataset:
    """A dataset that is published once a year as ``{year}{name}.txt``."""

    name: str
    table: str
    id_column: str
    fields: tuple[Field, ...]

    @staticmethod
    def parse(name: str) -> Dataset:
        """Look up a dataset by its name or table name."""
        for dataset in DATASETS:
            if name in (dataset.name, dataset.table):
                return dataset
        raise ValueError(f"there is no dataset named {name!r}")

    @property
    def measures(self) -> list[str]:
        """Names of the weight and duration columns."""
        return [field.name for field in self.fields if field.type == MEASURE]

    @property
    def raw_schema(self) -> str:
        """DDL schema of the dataset's raw table."""
        types = INGESTION_COLUMNS | {
            field.name: field.raw_type for field in self.fields
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


BERTHINGS = Dataset(
    name="Atracacao",
    table="atracacao",
    id_column="idatracacao",
    fields=(
        Field("idatracacao", "IDAtracacao", ID, required=True),
        Field("ano", "Ano", YEAR, required=True),
        Field("mes", "Mes", required=True),
        Field("sguf", "SGUF", required=True),
        Field("regiao_geografica", "Região Geográfica", required=True),
        Field("cdporto", "CDPorto"),
        Field("nome_porto", "Nome Porto"),
        Field("cdberco", "CDBerco"),
        Field("embarcacao", "Embarcação"),
        Field("tipo_navegacao", "Tipo Navegação"),
        Field("data_chegada", "Data Chegada"),
        Field("data_atracacao", "Data Atracação"),
        Field("data_desatracacao", "Data Desatracação"),
        Field("observacao", "Observação"),
    ),
)

DURATIONS = Dataset(
    name="TemposAtracacao",
    table="tempos_atracacao",
    id_column="idatracacao",
    fields=(
        Field("idatracacao", "IDAtracacao", ID, required=True),
        Field("tesperaatracacao", "TEsperaAtracacao", MEASURE, required=True),
        Field("tatracado", "TAtracado", MEASURE, required=True),
        Field("observacao", "Observação"),
    ),
)

CARGO = Dataset(
    name="Carga",
    table="carga",
    id_column="idcarga",
    fields=(
        Field("idcarga", "IDCarga", ID, required=True),
        Field("idatracacao", "IDAtracacao", ID, required=True),
        Field("cdmercadoria", "CDMercadoria", required=True),
        Field(
            "carga_geral_acondicionamento",
            "Carga Geral Acondicionamento",
            required=True,
        ),
        Field("vlpesocargabruta", "VLPesoCargaBruta", MEASURE, required=True),
        Field("origem", "Origem"),
        Field("destino", "Destino"),
        Field("sentido", "Sentido"),
        Field("natureza", "Natureza"),
    ),
)

ITEMS = Dataset(
    name="Carga_Conteinerizada",
    table="carga_conteinerizada",
    id_column="idcarga",
    fields=(
        Field("idcarga", "IDCarga", ID, required=True),
        Field(
            "cdmercadoriaconteinerizada", "CDMercadoriaConteinerizada", required=True
        ),
        Field(
            "vlpesocargaconteinerizada",
            "VLPesoCargaConteinerizada",
            MEASURE,
            required=True,
        ),
    ),
)

DATASETS = (BERTHINGS, DURATIONS, CARGO, ITEMS)
