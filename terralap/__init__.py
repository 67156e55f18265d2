"""Vector overlay analysis on Spark: layer loading, spatial joins, measurement and dissolve."""

from terralap import layer
from terralap.functions import st, units
from terralap.functions.registry import register
from terralap.operators.dissolve import dissolve, dissolve_to_parts, dissolve_to_pieces
from terralap.operators.join import (
    spatial_anti_join,
    spatial_join,
    spatial_left_join,
    spatial_semi_join,
)
from terralap.operators.join_kinds import join_by_shape
from terralap.operators.nearest import nearest
from terralap.session import get_session
from terralap.sources.shapefile_export import export_shapefiles
from terralap.sources.vector_files import read_vector
from terralap.sources.workspace import Workspace

__all__ = [
    "Workspace",
    "dissolve",
    "dissolve_to_parts",
    "dissolve_to_pieces",
    "export_shapefiles",
    "get_session",
    "join_by_shape",
    "layer",
    "nearest",
    "read_vector",
    "register",
    "spatial_anti_join",
    "spatial_join",
    "spatial_left_join",
    "spatial_semi_join",
    "st",
    "units",
]
