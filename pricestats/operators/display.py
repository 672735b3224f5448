"""Display projection: publication headers for one module and period.

Publication files carry Spanish headers, a module-specific product header and
period-suffixed measure names (``Precio promedio ABR2026``).  Because headers
differ per module and period, the projection applies to one (module, period)
slice of a report; the label map is an argument so other publications can
supply their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Product header of each survey module in publication files.
PRODUCT_HEADERS = {
    "crop_inputs": "Insumo agrícola",
    "livestock_inputs": "Insumo pecuario",
    "tools": "Herramienta o equipo",
    "packaging": "Empaque",
    "seed": "Material de propagación",
    "land_rent": "Arriendo",
    "services": "Servicio",
    "day_wages": "Jornal",
    "animals": "Especie",
}

# Fixed display labels of report columns.
COLUMN_LABELS = {
    "dept_code": "Código departamento",
    "dept_name": "Departamento",
    "muni_code": "Código municipio",
    "muni_name": "Municipio",
    "market": "Mercado",
    "cpc": "CPC",
    "product_group": "Grupo",
    "change_pct": "Variación porcentual",
    "coverage": "Cuenta",
    "trend": "Tendencia",
    "product_name": "Nombre",
    "presentation": "Presentación",
}


def display_labels(module: str, label: str, prev_label: str) -> dict[str, str]:
    """Full label map for one module and period code."""
    labels = dict(COLUMN_LABELS)
    labels["product"] = PRODUCT_HEADERS.get(module, "Producto")
    labels["mean_price"] = f"Precio promedio {label}"
    labels["prev_mean"] = f"Precio promedio {prev_label}"
    return labels


def display_projection(report: DataFrame, module: str, period: dt.date, prev_period: dt.date,
                       labels: dict[str, str] | None = None) -> DataFrame:
    """The report rows of one module and period with display headers."""
    from pricestats.functions.periods import MONTH_CODES

    code = lambda d: f"{MONTH_CODES[d.month - 1]}{d.year:04d}"
    labels = labels or display_labels(module, code(period), code(prev_period))
    rows = report.filter((F.col("module") == module) & (F.col("period") == F.lit(period)))
    rows = rows.drop("module", "period")
    return rows.withColumnsRenamed({c: labels[c] for c in rows.columns if c in labels})


def with_headers(report: DataFrame, modules: DataFrame) -> DataFrame:
    """Every report row with the headers of its module and period.

    Columns with one header for all modules are renamed; ``product``,
    ``mean_price`` and ``prev_mean`` keep their names and get a column with
    their header each.
    """
    from pricestats.functions.periods import period_label, previous_period

    product = F.lit("Producto")
    for module, header in PRODUCT_HEADERS.items():
        product = F.when(F.col("module") == module, header).otherwise(product)
    steps = modules.select("module", F.col("step_months").alias("_step"))
    headed = report.join(steps, "module", "left").withColumns({
        "product_header": product,
        "mean_price_header": F.concat(F.lit("Precio promedio "), period_label("period")),
        "prev_mean_header": F.concat(F.lit("Precio promedio "), period_label(previous_period("period", "_step"))),
    })
    return headed.drop("_step").withColumnsRenamed({c: label for c, label in COLUMN_LABELS.items() if c in report.columns})
