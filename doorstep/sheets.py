"""Schemas and domain constants for the two sheets of a carrier's daily workbook."""

from typing import NamedTuple


class SheetColumn(NamedTuple):
    """Maps a sheet header to its column name in bronze (``raw``) and from silver onward (``clean``)."""

    header: str
    raw: str
    clean: str


class Sheet(NamedTuple):
    """A sheet's name in the workbook, its label in lineage columns and its required columns."""

    name: str
    label: str
    columns: tuple[SheetColumn, ...]

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]

    @property
    def raw_names(self) -> list[str]:
        return [column.raw for column in self.columns]

    @property
    def clean_names(self) -> dict[str, str]:
        """Mapping from bronze to silver column names."""
        return {column.raw: column.clean for column in self.columns}


# One row per sub-order on a route.
TRIPS = Sheet(
    "VIAJES DIARIOS",
    "VIAJES_DIARIOS",
    (
        SheetColumn("Suborden", "suborden", "suborder_id"),
        SheetColumn("Do", "documento", "document_id"),
        SheetColumn("Estado", "estado", "status"),
        SheetColumn("Patente", "patente", "vehicle"),
        SheetColumn("Empresa", "empresa", "company"),
        SheetColumn("Idruta", "idruta", "route_id"),
        SheetColumn("Posicionruta", "posicionruta", "route_position"),
        SheetColumn("Ct", "ct", "hub"),
        SheetColumn("Direccion", "direccion", "address"),
        SheetColumn("Localidad", "localidad", "locality"),
        SheetColumn("Region", "region", "region"),
        SheetColumn("Volumen", "volumen", "volume_m3"),
        SheetColumn("Horainicio", "horainicio", "start_time"),
        SheetColumn("Horafin", "horafin", "end_time"),
        SheetColumn("Fechainicioruta", "fechainicioruta", "route_started_at"),
        SheetColumn("Fechapactada", "fechapactada", "promised_at"),
        SheetColumn("Fechaentregareal", "fechaentregareal", "delivered_at"),
        SheetColumn("Fechaestimada", "fechaestimada", "estimated_at"),
        SheetColumn("Comentarionoentrega", "comentarionoentrega", "failure_comment"),
        SheetColumn("Motivonoentrega", "motivonoentrega", "failure_reason"),
        SheetColumn("LPN", "lpn", "package_id"),
        SheetColumn("LPN_Container", "lpn_container", "container_id"),
        SheetColumn("Commerce", "commerce", "merchant"),
        SheetColumn("ParentOrder", "parentorder", "parent_order_id"),
        SheetColumn("Activa", "activa", "is_active"),
    ),
)

# One row per returned package. The first header uses a degree sign (U+00B0), while the two
# "Nº" headers use an ordinal indicator (U+00BA). "Estado.1" is the second column with the header "Estado".
RETURNS = Sheet(
    "DEVOLUCIONES",
    "DEVOLUCIONES",
    (
        SheetColumn("N° Recepción", "nro_recepcion", "receipt_id"),
        SheetColumn("Seller", "seller", "seller"),
        SheetColumn("Nº de Etiqueta", "nro_etiqueta", "label_id"),
        SheetColumn("Nº de OC", "nro_oc", "purchase_order_id"),
        SheetColumn("Estado", "estado_recepcion", "reception_status"),
        SheetColumn("Observaciones", "observaciones", "reason"),
        SheetColumn("Patente", "patente", "vehicle"),
        SheetColumn("Fecha viaje", "fecha_viaje", "trip_at"),
        SheetColumn("Fecha devolución", "fecha_devolucion", "returned_at"),
        SheetColumn("Estado.1", "estado_devolucion", "return_status"),
    ),
)

SHEETS = (TRIPS, RETURNS)

# Cell values treated as null.
MISSING_VALUES = frozenset(
    {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan"}
)

# Trip statuses after cleaning: completed, failed delivery attempt, planned, out for delivery, cancelled.
COMPLETED = "Terminado"
FAILED = "Pendiente"
CANCELLED = "Anulado"
STATUSES = (COMPLETED, FAILED, "Planificado", "En Reparto", CANCELLED)

# Terminal return statuses, where the carrier no longer holds the package: returned to seller, or written off.
CLOSED_RETURNS = ("Devuelto A Vendedor", "Dado De Baja")
