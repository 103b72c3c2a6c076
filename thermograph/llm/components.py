"""Connected components of large graphs."""

from thermograph.operators.components import connected_components

__all__ = ["connected_components"]
