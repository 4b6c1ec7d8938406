"""Serialize a sequential network to ONNX for serving."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

# From the ONNX specification: IR and opset versions, element type codes, attribute type codes, and
# the protobuf field numbers of the messages needed for a sequential network.
FORMAT_VERSION, OPERATOR_SET = 8, 14
ELEMENT_TYPES = {"float32": 1, "float64": 11}
INT_ATTRIBUTE, INTS_ATTRIBUTE = 2, 7
PROTO_FIELD_NUMBERS = {
    "model": {"ir_version": 1, "graph": 7, "opset_import": 8},
    "opset": {"version": 2},
    "graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "node": {"input": 1, "output": 2, "op_type": 4, "attribute": 5},
    "attribute": {"name": 1, "i": 3, "ints": 8, "type": 20},
    "tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "value": {"name": 1, "type": 2},
    "type": {"tensor_type": 1},
    "tensor_type": {"elem_type": 1, "shape": 2},
    "shape": {"dim": 1},
    "dim": {"dim_value": 1, "dim_param": 2},
}


@dataclass(frozen=True, eq=False)
class Layer:
    """An ONNX operator applied to the previous layer's output and to its own weights."""

    operator: str
    weights: Sequence[np.ndarray] = ()
    attributes: Mapping[str, int | list[int]] = field(default_factory=dict)


def serialize_onnx_model(
    input_shape: Sequence[int], layers: Sequence[Layer], dtype: str = "float32"
) -> bytes:
    """Serialize the layers as an ONNX model that takes a batch of inputs of the given shape."""
    elem_type = ELEMENT_TYPES[dtype]
    nodes = []
    initializers = []
    prev_output = "input"
    for layer_index, layer in enumerate(layers):
        weight_names = [
            f"weights{layer_index}_{index}" for index in range(len(layer.weights))
        ]
        for name, values in zip(weight_names, layer.weights):
            data = values.astype(np.dtype(dtype).newbyteorder("<")).tobytes()
            shape = list(values.shape)
            initializers.append(
                _encode_message(
                    "tensor", dims=shape, data_type=elem_type, name=name, raw_data=data
                )
            )
        nodes.append(
            _encode_message(
                "node",
                input=[prev_output, *weight_names],
                output=f"layer{layer_index}",
                op_type=layer.operator,
                attribute=[
                    _encode_attribute(*pair) for pair in layer.attributes.items()
                ],
            )
        )
        prev_output = f"layer{layer_index}"

    dims = [_encode_message("dim", dim_param="batch")]
    dims += [_encode_message("dim", dim_value=size) for size in input_shape]
    graph = _encode_message(
        "graph",
        node=nodes,
        name="network",
        initializer=initializers,
        input=_value(
            "input", elem_type=elem_type, shape=_encode_message("shape", dim=dims)
        ),
        output=_value(prev_output, elem_type=elem_type),
    )
    opset = _encode_message("opset", version=OPERATOR_SET)
    return _encode_message(
        "model", ir_version=FORMAT_VERSION, graph=graph, opset_import=opset
    )


def _encode_attribute(name: str, value: int | list[int]) -> bytes:
    if isinstance(value, int):
        return _encode_message("attribute", name=name, i=value, type=INT_ATTRIBUTE)
    return _encode_message("attribute", name=name, ints=value, type=INTS_ATTRIBUTE)


def _value(name: str, **tensor_type) -> bytes:
    type_proto = _encode_message(
        "type", tensor_type=_encode_message("tensor_type", **tensor_type)
    )
    return _encode_message("value", name=name, type=type_proto)


def _encode_message(kind: str, **values) -> bytes:
    """Encode a protobuf message with integer, string, nested message and repeated fields."""
    parts = []
    for name, value in values.items():
        tag = PROTO_FIELD_NUMBERS[kind][name] << 3
        for item in value if isinstance(value, list) else [value]:
            if isinstance(item, int):
                parts += [_encode_varint(tag), _encode_varint(item)]
            else:
                data = item.encode() if isinstance(item, str) else item
                parts += [_encode_varint(tag | 2), _encode_varint(len(data)), data]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
