"""Column layouts and fixed lookup values of the accident/weather data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 text columns of an accident CSV record, in file order.
ACCIDENT_COLUMNS = [
    "id", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia",
    "sentido_via", "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo",
    "pessoas", "mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados",
    "feridos", "veiculos", "latitude", "longitude", "regional", "delegacia", "uop",
]

# The eight people/vehicle counts, in file order.
COUNT_COLUMNS = [
    "pessoas", "mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados",
    "feridos", "veiculos",
]

# Ten hourly variables requested from the archive service, in stored column order.
HOURLY_VARIABLES = [
    "precipitation", "weather_code", "temperature_2m", "relative_humidity_2m",
    "dew_point_2m", "cloud_cover_low", "wind_speed_10m", "wind_gusts_10m",
    "shortwave_radiation", "is_day",
]

# The 13 text columns of a stored weather row, in file order.
WEATHER_COLUMNS = ["latitude", "longitude", "timestamp"] + HOURLY_VARIABLES

# The eight measures copied into the mart after code, label and precipitation.
WEATHER_MEASURES = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "cloud_cover_low",
    "wind_speed_10m", "wind_gusts_10m", "shortwave_radiation", "is_day",
]

ARCHIVE_TIMEZONE = "America/Sao_Paulo"


def all_text(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


ACCIDENT_RAW_SCHEMA = all_text(ACCIDENT_COLUMNS)
WEATHER_RAW_SCHEMA = all_text(WEATHER_COLUMNS)

# WMO weather codes and the Spanish labels used for the measured weather.
WMO_LABELS = {
    0: "Despejado",
    1: "Mayormente despejado",
    2: "Parcialmente nublado",
    3: "Nublado",
    45: "Niebla",
    48: "Niebla con escarcha",
    51: "Llovizna leve",
    53: "Llovizna moderada",
    55: "Llovizna intensa",
    61: "Lluvia leve",
    63: "Lluvia moderada",
    65: "Lluvia intensa",
    71: "Nevada leve",
    73: "Nevada moderada",
    75: "Nevada intensa",
    77: "Granizo",
    80: "Chubasco leve",
    81: "Chubasco moderado",
    82: "Chubasco intenso",
    85: "Chubasco de nieve leve",
    86: "Chubasco de nieve intenso",
    95: "Tormenta",
    96: "Tormenta con granizo leve",
    99: "Tormenta con granizo intenso",
}
WMO_UNKNOWN = "Desconocido"

# Labels used when reading single-accident provider answers: the table above
# with these six labels replaced and code 86 left out (it falls back to "WMO 86").
PROVIDER_WMO_OVERRIDES = {
    0: "Cielo despejado",
    1: "Principalmente despejado",
    80: "Chubascos leves",
    81: "Chubascos moderados",
    82: "Chubascos violentos",
    85: "Chubascos de nieve leves",
}
PROVIDER_WMO_LABELS = {
    code: PROVIDER_WMO_OVERRIDES.get(code, label)
    for code, label in WMO_LABELS.items()
    if code != 86
}
