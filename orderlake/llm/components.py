"""Connected components, as the text operators use them."""

from orderlake.operators.components import merge_components, stars

__all__ = ["merge_components", "stars"]
