"""The arguments an extract or load stage accepts.

These lists are the rules of a stage list: a key outside them is an
error, a required key that is absent is an error, and the modes must be
spelled exactly as below.
"""

EXTRACT = "Extract"
LOAD = "Load"
STAGE_TYPES = (EXTRACT, LOAD)

# Keys every stage may carry.
COMMON_KEYS = ("type", "name", "description", "environments", "numPartitions", "partitionBy", "params")
# Keys only an extract stage may carry, and the ones it must carry.
EXTRACT_KEYS = ("input", "outputView", "persist")
EXTRACT_REQUIRED = ("name", "input", "outputView")
# Keys only a load stage may carry, and the ones it must carry.
LOAD_KEYS = ("inputView", "output", "saveMode", "outputMode")
LOAD_REQUIRED = ("name", "inputView", "output")

# Accepted spellings of the save and output modes, and their defaults.
SAVE_MODES = ("Append", "ErrorIfExists", "Ignore", "Overwrite")
OUTPUT_MODES = ("Append", "Complete", "Update")
DEFAULT_SAVE_MODE = "Overwrite"
DEFAULT_OUTPUT_MODE = "Append"

UNNAMED = "unnamed stage"
