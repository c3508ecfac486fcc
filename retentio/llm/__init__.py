"""Text jobs for preparing language-model training data.

Every operator takes a table of documents (by default columns doc_id and
text; other columns are ignored unless an operator says otherwise) and
returns a DataFrame. Functions that run inside tasks are shipped with their
job, so executors need numpy, pyarrow and the tokenizer libraries, but no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
