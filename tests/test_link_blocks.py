"""Links in blocks of users: values reach every user, and only one row per movie and block comes back."""

import numpy as np
import pandas as pd
from reelstats.plans.cores import user_depths


def test_depth_of_each_user():
    class Links:
        owner, place = np.array([0, 0, 0, 1, 2, 2]), np.array([0, 1, 2, 2, 1, 0])

    assert user_depths(Links, np.array([5, 1, 2])).tolist() == [2, 1, 1]
