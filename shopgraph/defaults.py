"""Default parameters of the analyses, kept together.

Support threshold, list and sample sizes, the extract size, the histogram bin width, the preview
length, the two text filters, the report-line format and the header of the outcomes table.
"""

SUPPORT_THRESHOLD = 50
TOP_MEMBERS = 30
TOP_SPENDERS = 20
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
EXTRACT_SIZE = 500
BIN_WIDTH = 5000
PREVIEW_ROWS = 10
MATCH_TEXT = "female"
EXCLUDE_TEXT = "Electronics"
REPORT_LINE_FORMAT = "%7d %s"
OUTCOMES_HEADER = ("Category", "Count", "Mean", "Median", "Min", "Max")
THRESHOLD_CANDIDATES = (0, 50, 1000, 100000, 1000000)
EXAMPLE_CATEGORY = "Home Goods"
