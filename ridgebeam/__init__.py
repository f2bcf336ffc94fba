"""Rank building contractors by how efficiently they would build an accessory dwelling unit (ADU).

The core metric is *pace*: construction days per approved inspection. Lower is better.
"""

__version__ = "0.1.0"
