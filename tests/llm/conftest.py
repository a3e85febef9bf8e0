import os

import pytest


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(f"{path}/documents.parquet"):
        pytest.skip("no documents here")
    return path
