"""Heat and marker layers of the failure map, built from scored, geolocated readings."""

import json
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fleetspark.functions.basics import named_struct
from fleetspark.functions.json_text import json_object
from fleetspark.functions.markers import (
    ALERT_THRESHOLD,
    confidence,
    format_tooltip,
    is_alert,
    marker_style,
    predicted_class,
)
from fleetspark.sources import files
from fleetspark.sources.store import Store

# Layer names and marker size expected by the map client.
HEAT_LAYER = "heat"
MARKER_LAYER = "1"
MARKER_SIZE = "C9"

# Store-relative path of the manifest that lists the current GeoJSON files for map clients.
MANIFEST = "geojson/manifest.json"


def with_prediction(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add the predicted class, prediction confidence and marker colour."""
    probability = col("failure_probability")
    return scored.withColumns(
        {
            "prediction": predicted_class(probability),
            "prediction_probability": confidence(probability),
            "style": marker_style(probability, threshold),
        }
    )


def _style_struct(tooltip: Column, style: Column, layer: str) -> Column:
    return named_struct(
        infotip=tooltip, style=style, layer=lit(layer), markersize=lit(MARKER_SIZE)
    )


@cache
def _explode_layer_styles(threshold: float) -> Column:
    probability = col("failure_probability")
    tooltip = format_tooltip(col("id_machine"), confidence(probability))
    marker = _style_struct(tooltip, marker_style(probability, threshold), MARKER_LAYER)
    heat = _style_struct(lit(""), lit("red"), HEAT_LAYER)
    alert = is_alert(probability, threshold)
    return inline(when(alert, array(marker, heat)).otherwise(array(marker)))


def build_map_layers(
    scored: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    extra_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Build a marker row for every reading and a heat row for every alert.

    Both layers are built in a single pass, as a union would read and score the input twice.
    """
    machine_id = col("id_machine").alias("id")
    return scored.select(
        *extra_cols, machine_id, "lon", "lat", _explode_layer_styles(threshold)
    )


def build_heat_layer(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Build the heat layer of high-confidence failure predictions."""
    return build_map_layers(scored, threshold).where(col("layer") == HEAT_LAYER)


def build_marker_layer(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Build the layer of red and green markers."""
    return build_map_layers(scored, threshold).where(col("layer") == MARKER_LAYER)


def publish_geojson(layers: DataFrame, store: Store) -> None:
    """Publish the map as newline-delimited GeoJSON Features, partitioned by layer.

    Clients read the store's ``MANIFEST``, which lists each layer's files relative to itself. A
    refresh writes new files before updating the manifest, so both layers switch together and
    in-progress downloads are unaffected.
    """
    point = named_struct(type=lit("Point"), coordinates=array("lon", "lat"))
    feature = json_object(
        type=lit("Feature"),
        geometry=when(col("lon").isNotNull(), point),
        properties=struct("id", "layer", "style", "infotip", "markersize"),
    )
    lines = layers.select("layer", feature.alias("feature_text"))
    with store.new_version("features") as staging_path:
        lines.write.partitionBy("layer").text(staging_path)
    path = store.latest_folder("features")
    relative_path = path.removeprefix(store.root)
    files_by_layer = {
        layer: [
            f"..{relative_path}/layer={layer}/{name}"
            for name in files.list_names(store.spark, f"{path}/layer={layer}")
        ]
        for layer in (HEAT_LAYER, MARKER_LAYER)
    }
    files.write_text(
        store.spark, f"{store.root}/{MANIFEST}", json.dumps({"layers": files_by_layer})
    )


def list_published_files(store: Store) -> list[str]:
    """Return the paths of the GeoJSON files listed in the store's manifest."""
    layers = json.loads(files.read_text(store.spark, f"{store.root}/{MANIFEST}"))[
        "layers"
    ]
    return [
        store.root + path.removeprefix("..")
        for paths in layers.values()
        for path in paths
    ]
