"""Catalogue ids of the object types and attributes used by specific jobs."""

DAMAGE_REPORT = 50

SPEED_ZONE = 210
SPEED = 21001

SURFACE = 220
SURFACE_KIND = 22001

RETAINING_EDGE = 487
MATERIAL = 48701
MATERIALS = ("Betong", "Naturstein", "Tre", "Stål")

BARRIER_FIELD = 601
CONDITION = 60101

# Attribute names shared by many object types.
NOTE_ATTRIBUTE = "Merknad"
AREA_ATTRIBUTE = "Geometri, flate"
