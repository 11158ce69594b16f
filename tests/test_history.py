import random
from datetime import datetime, timezone

import numpy as np
import pyarrow.parquet as pq
from courtline.streaming import history

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_links_of_late_numbers():
    known = np.array([10, 20, 30])
    numbers, changed, successors = history.link_versions(known, np.array([25, 5, 40]))
    assert numbers.tolist() == [5, 10, 20, 25, 30, 40]
    assert dict(zip(changed.tolist(), successors.tolist())) == {5: 10, 20: 25, 25: 30, 30: 40, 40: -1}
