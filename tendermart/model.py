"""Catalogues and fixed vocabularies of the procurement model.

The values below are the closed lists the warehouse accepts. They are part of
the data contract shared with downstream consumers, so they are stated here
once and reused by normalisation, validation and the constraint audit.
"""

from __future__ import annotations

# Process status catalogue, in lifecycle order.
PROCESS_STATUSES = (
    "PLANNED",
    "PUBLISHED",
    "OPEN",
    "EVALUATION",
    "AWARDED",
    "CONTRACTED",
    "COMPLETED",
    "CANCELLED",
    "DESERTED",
    "SUSPENDED",
)

# Supplier type catalogue.
SUPPLIER_TYPES = (
    "PERSON",
    "COMPANY",
    "CONSORTIUM",
    "NONPROFIT",
    "PUBLIC_ENTITY",
    "FOREIGN_SUPPLIER",
    "UNKNOWN",
)

# Currency codes accepted without a warning (compared upper-cased).
CURRENCIES = ("CRC", "USD", "EUR", "GTQ", "HNL", "SVC", "NIO", "PAB")

DATA_QUALITY_STATUSES = ("COMPLETE", "PARTIAL", "INVALID", "DUPLICATE")
NORMALISATION_STATUSES = ("PENDING", "PROCESSED", "REVIEW_REQUIRED", "ERROR")

# Local currency of the relational source: a non-empty local amount is
# always labelled with it.
LOCAL_CURRENCY = "CRC"

# Column lists of the relational source files, as landed. Used as the
# default expectation of the schema drift audit.
RELATIONAL_DATASETS = {
    "award_lines": (
        "nro_sicop", "linea", "prod_id", "numero_procedimiento", "descr_procedimiento",
        "tipo_procedimiento", "cedula", "institucion", "descr_bien_servicio", "objeto_gasto",
        "cedula_proveedor", "nombre_proveedor", "tipo_oferta", "fecha_adjud_firme",
        "monto_adju_linea_crc", "monto_adju_linea", "moneda_adjudicada", "fecha_rev",
    ),
    "notices": (
        "nro_sicop", "nro_procedimiento", "cartel_nm", "cartel_stat", "cedula_institucion",
        "tipo_procedimiento", "fecha_publicacion", "fechah_apertura", "monto_est",
        "tipo_moneda", "clas_obj",
    ),
    "institutions": ("cedula", "nombre_institucion"),
    "supplier_registry": ("cedula_proveedor", "nombre_proveedor", "tipo_proveedor"),
}

# Lookup key of each relational dataset.
LOOKUP_KEYS = {
    "notices": "nro_sicop",
    "institutions": "cedula",
    "supplier_registry": "cedula_proveedor",
}

# Fields whose source text is kept for issue rows (raw value lineage).
LINEAGE_FIELDS = (
    "process_number",
    "title",
    "buyer_name",
    "buyer_tax_id",
    "publication_date",
    "closing_date",
    "currency_code",
    "source_last_modified_at",
)

AMOUNT_TYPE = "decimal(38,6)"
