"""Tests that short tasks in iterative jobs avoid unnecessary per-task overhead."""

import gc
import os
import socket
from unittest.mock import patch
from oddsmith.models import growth


def test_worker_calls_gc_freeze_once_without_counting_frozen_objects():
    with (
        patch.dict(os.environ, clear=True),
        patch.object(gc, "freeze") as mock_freeze,
        patch.object(gc, "get_freeze_count") as mock_get_freeze_count,
    ):
        for _ in range(3):
            list(growth._group_rows_by_node({}, []))
    assert (mock_freeze.call_count, mock_get_freeze_count.call_count) == (1, 0)


def test_sets_tcp_quickack_when_supported():
    sock, peer = socket.socketpair()
    with sock, peer, patch.object(socket.socket, "setsockopt") as mock_setsockopt:
        list(growth._group_rows_by_node({}, []))
    options = [call.args[1] for call in mock_setsockopt.call_args_list]
    assert (getattr(socket, "TCP_QUICKACK", None) in options) == hasattr(
        socket, "TCP_QUICKACK"
    )
