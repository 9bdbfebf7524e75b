"""Forward and backward passes of the LSTM autoencoder, run by a Spark task on one batch of windows.

The encoder LSTM reads a window, the decoder LSTM gets the encoder's last hidden state at every
step, and a linear layer maps each decoder step back to the features. Batches are laid out as
``[step, feature, window]``, which keeps each gate contiguous in memory. The step loops allocate
nothing: the last argument of each numpy call there is its output buffer.

On small batches, numpy call overhead exceeds the compute time, so several networks can be stacked.
Their batches share buffers and numpy calls, and each network gets the same result as it would on its own.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np


def tensor_shapes(n_features: int, hidden_size: int) -> dict[str, tuple[int, ...]]:
    """Return the names and shapes of the trainable tensors, ordered as in the flat weight vector."""
    n_gate_rows = 4 * hidden_size
    return {
        "enc_w_ih": (n_gate_rows, n_features),
        "enc_w_hh": (n_gate_rows, hidden_size),
        "enc_b_ih": (n_gate_rows,),
        "enc_b_hh": (n_gate_rows,),
        "dec_w_ih": (n_gate_rows, hidden_size),
        "dec_w_hh": (n_gate_rows, hidden_size),
        "dec_b_ih": (n_gate_rows,),
        "dec_b_hh": (n_gate_rows,),
        "out_w": (n_features, hidden_size),
        "out_b": (n_features,),
    }


def unflatten_weights(
    weights: np.ndarray, n_features: int, hidden_size: int
) -> dict[str, np.ndarray]:
    """Return named views into a flat weight vector or a stack of weight vectors."""
    tensors, start = {}, 0
    for name, shape in tensor_shapes(n_features, hidden_size).items():
        tensors[name] = weights[..., start : start + math.prod(shape)].reshape(
            *weights.shape[:-1], *shape
        )
        start += math.prod(shape)
    return tensors


def initial_weights(n_features: int, hidden_size: int, seed: int) -> np.ndarray:
    """Return float32 weights sampled uniformly within ``1 / sqrt(hidden_size)`` of zero."""
    size = sum(
        math.prod(shape) for shape in tensor_shapes(n_features, hidden_size).values()
    )
    bound = hidden_size**-0.5
    return np.random.default_rng(seed).uniform(-bound, bound, size).astype(np.float32)


@cache
def _warm_up_blas_workspace(dtype: np.dtype) -> None:
    """Run one large matrix multiplication per process to map numpy's BLAS workspace into memory.

    Smaller multiplications prefetch beyond the region they use, which is slow while those pages are unmapped.
    """
    np.matmul(*np.ones((2, 256, 256), dtype))


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a zero-filled array aligned to a cache line, where SIMD instructions are fastest."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + 64, np.uint8)
    offset = -buffer.ctypes.data % 64
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


class _Layer:
    """An LSTM layer for one network or a ``stack`` of networks, with buffers reused across same-shaped batches.

    ``sources[t]`` concatenates the previous hidden state with the inputs of step t, so that one matrix
    multiplication computes all four gates. ``states[t]`` holds the output, input, forget and candidate gates,
    followed by the previous cell state. Unless ``recording`` is set, all steps share one state buffer.
    """

    def __init__(
        self,
        stack: tuple[int, ...],
        steps: int,
        size: int,
        n_inputs: int,
        batch_size: int,
        dtype: np.dtype,
        recording: bool,
    ):
        _warm_up_blas_workspace(dtype)
        self.stack, self.size = stack, size
        # The initial hidden state is zero, so a layer without inputs can skip the matmul in its first step.
        self.first_product = 0 if n_inputs else 1
        self.product = np.matmul if stack else np.ndarray.dot
        n_states = steps + 1 if recording else 1
        width = math.prod(stack) * batch_size
        sources = _aligned_zeros(dtype, steps + 1, size + n_inputs, width)
        states = _aligned_zeros(dtype, n_states, 5, size, width)
        tanh_c = _aligned_zeros(dtype, n_states, size, width)
        self.scratch = _aligned_zeros(dtype, 9, size, width)
        self.constant = _aligned_zeros(dtype, 4, size, width)
        self.first_cell = states[0, 4]
        self.d_hidden = _aligned_zeros(dtype, n_states - 1, size, width)
        self.numbers = [np.array(value, dtype) for value in (1, 0.5, 0.25)]
        self.sources, self.hidden = self.by_network(sources[:-1]), self.by_network(
            sources[1:, :size]
        )
        state_rows = self.by_network(states.reshape(n_states, 5 * size, width))
        self.d_gates = state_rows[..., :-1, size:, :]
        # Matmul output writes are scattered, so all steps share one output buffer that stays in the CPU cache.
        self.sums = self.scratch[:4] if recording else states[0, :4]
        self.sum_rows = self.by_network(self.sums.reshape(4 * size, width))
        self.forward_views, self.backward_views = [], []
        for t in range(steps):
            state = states[t % n_states]
            cell = states[(t + 1) % n_states, 4]
            step_rows = state_rows[..., t % n_states, :, :]
            outputs = (tanh_c[t % n_states], sources[t + 1, :size])
            gates = (state[:4], state[:3], state[1:3], state[3:], state[0])
            self.forward_views.append(
                (self.sources[..., t, :, :], *gates, cell, *outputs)
            )
            self.backward_views.append(
                (step_rows[..., size:, :], state[:3], state[1:4], *state, *outputs)
            )

    def by_network(self, buffer: np.ndarray) -> np.ndarray:
        """Return a view of ``[..., window]`` as ``[network, ..., window]`` if networks are stacked."""
        if not self.stack:
            return buffer
        *leading_axes, network_axis = range(buffer.ndim)
        return buffer.reshape(*buffer.shape[:-1], *self.stack, -1).transpose(
            network_axis, *leading_axes, -1
        )

    def _for_tanh(self, gate_rows: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Move the output gate first and halve the sigmoid gate rows, since sigmoid(x) = (tanh(x / 2) + 1) / 2."""
        size = self.size
        np.multiply(gate_rows[..., -size:, :], 0.5, out[..., :size, :])
        np.multiply(gate_rows[..., : 2 * size, :], 0.5, out[..., size:-size, :])
        out[..., -size:, :] = gate_rows[..., 2 * size : -size, :]
        return out

    def forward(
        self, weights: np.ndarray, bias: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the hidden states of all steps, using ``weights @ sources[t] + bias`` as gate pre-activations."""
        matmul, (one, half, _), preactivations, cell_terms = (
            self.product,
            self.numbers,
            self.sums,
            self.scratch[:2],
        )
        weights, (input_term, forget_term) = (
            self._for_tanh(weights, np.empty(weights.shape, weights.dtype)),
            cell_terms,
        )
        if bias is not None:
            self._for_tanh(
                bias, self.by_network(self.constant.reshape(4 * self.size, -1))
            )
        self.first_cell[:] = 0
        for t, (
            source,
            gates,
            sigmoids,
            i_and_f,
            g_and_c_prev,
            o,
            c,
            tanh_c,
            h,
        ) in enumerate(self.forward_views):
            if t < self.first_product:
                preactivations[:] = 0
            else:
                matmul(weights, source, self.sum_rows)
            if bias is not None:
                preactivations += self.constant
            np.tanh(preactivations, gates)
            sigmoids += one
            sigmoids *= half
            np.multiply(i_and_f, g_and_c_prev, cell_terms)
            np.add(forget_term, input_term, c)
            np.multiply(o, np.tanh(c, tanh_c), h)
        return self.hidden

    def backward(self, w_hh: np.ndarray, first_output_step: int) -> np.ndarray:
        """Return the weight gradient for the last ``forward`` call, given ``d_hidden`` from ``first_output_step`` on.

        Each state is overwritten with its slice of ``d_gates`` while that memory is still in the CPU cache.
        """
        matmul, (one, half, quarter), w_hh_transposed = (
            self.product,
            self.numbers,
            np.ascontiguousarray(w_hh.mT),
        )
        dh, dc, di, df, dg, o_deriv, _, _, g_deriv = self.scratch
        d_ifg = self.scratch[2:5]
        sigmoid_derivs = self.scratch[5:8]
        ifg_derivs = self.scratch[6:]
        dh_by_network = self.by_network(dh)
        self.scratch[:2] = 0
        for t in reversed(range(len(self.backward_views))):
            d_gates, sigmoids, ifg, o, i, f, g, c_prev, tanh_c, h = self.backward_views[
                t
            ]
            if t >= first_output_step:
                dh += self.d_hidden[t]
            dc += np.multiply(dh, np.subtract(o, np.multiply(h, tanh_c, di), di), di)
            np.square(np.subtract(sigmoids, half, sigmoid_derivs), sigmoid_derivs)
            np.subtract(quarter, sigmoid_derivs, sigmoid_derivs)
            np.subtract(one, np.square(g, g_deriv), g_deriv)
            np.multiply(dc, g, di)
            np.multiply(dc, c_prev, df)
            np.multiply(dc, i, dg)
            dc *= f
            dh *= tanh_c
            np.multiply(d_ifg, ifg_derivs, ifg)
            np.multiply(dh, o_deriv, c_prev)
            if t:
                matmul(w_hh_transposed, d_gates, dh_by_network)
        d_gates, sources = (
            buffer[..., self.first_product :, :, :]
            for buffer in (self.d_gates, self.sources.mT)
        )
        if not self.stack:
            return (d_gates @ np.ascontiguousarray(sources)).sum(0)
        # Accumulate one step at a time: for stacked networks, the terms of all steps would not fit in the CPU cache.
        total, term = _aligned_zeros(
            dh.dtype, 2, *self.stack, 4 * self.size, sources.shape[-1]
        )
        for d_step, source in zip(d_gates.swapaxes(0, 1), sources.swapaxes(0, 1)):
            total += matmul(d_step, np.ascontiguousarray(source), term)
        return total


class Network:
    """An autoencoder backed by a flat weight vector; in-place changes to the vector take effect immediately.

    A weight matrix defines a stack of networks, one per row. Batches and results then have a leading network axis.
    """

    def __init__(self, weights: np.ndarray, n_features: int, hidden_size: int):
        self.hidden_size = hidden_size
        self.stack = weights.shape[:-1]
        self.tensors = unflatten_weights(weights, n_features, hidden_size)
        self._layout = None

    def reconstruct(self, windows: np.ndarray, recording: bool = False) -> np.ndarray:
        (steps, n_features, batch_size), size, w = (
            windows.shape[-3:],
            self.hidden_size,
            self.tensors,
        )
        if self._layout != (steps, batch_size, recording):
            self._layout = (steps, batch_size, recording)
            self._encoder = _Layer(
                self.stack,
                steps,
                size,
                n_features + 1,
                batch_size,
                windows.dtype,
                recording,
            )
            self._decoder = _Layer(
                self.stack, steps, size, 0, batch_size, windows.dtype, recording
            )
            # Fix the encoder's last input at 1 to fold its biases into the weight matrix.
            self._encoder.sources[..., -1, :] = 1
        self._encoder.sources[..., size:-1, :] = windows
        encoder_weights = np.concatenate(
            [w["enc_w_hh"], w["enc_w_ih"], (w["enc_b_ih"] + w["enc_b_hh"])[..., None]],
            -1,
        )
        latent = self._encoder.forward(encoder_weights)[..., -1, :, :]
        decoder_bias = (
            w["dec_w_ih"] @ latent + (w["dec_b_ih"] + w["dec_b_hh"])[..., None]
        )
        outputs = w["out_w"][..., None, :, :] @ self._decoder.forward(
            w["dec_w_hh"], decoder_bias
        )
        return np.add(outputs, w["out_b"][..., None, :, None], order="C")

    def loss_and_gradient(
        self, windows: np.ndarray
    ) -> tuple[float | list[float], np.ndarray]:
        """Return the batch's mean squared reconstruction error and its gradient as a flat vector."""
        residual = self.reconstruct(windows, recording=True)
        residual -= windows
        size = self.hidden_size
        w = self.tensors
        encoder = self._encoder
        decoder = self._decoder
        d_out = residual * (2 / math.prod(windows.shape[-3:]))
        np.matmul(
            w["out_w"].mT[..., None, :, :], d_out, decoder.by_network(decoder.d_hidden)
        )
        d_out_w = (d_out @ decoder.hidden.mT).sum(-3)
        d_decoder = decoder.backward(w["dec_w_hh"], 0)
        d_decoder_bias = decoder.d_gates.sum(-3)
        np.matmul(
            w["dec_w_ih"].mT, d_decoder_bias, encoder.by_network(encoder.d_hidden[-1])
        )
        d_encoder = encoder.backward(w["enc_w_hh"], windows.shape[-3] - 1)
        d_bias = d_decoder_bias.sum(-1)
        gradient = {
            "enc_w_ih": d_encoder[..., size:-1],
            "enc_w_hh": d_encoder[..., :size],
            "enc_b_ih": d_encoder[..., -1],
            "enc_b_hh": d_encoder[..., -1],
            "dec_w_ih": d_decoder_bias @ encoder.hidden[..., -1, :, :].mT,
            "dec_w_hh": d_decoder,
            "dec_b_ih": d_bias,
            "dec_b_hh": d_bias,
            "out_w": d_out_w,
            "out_b": d_out.sum(-3).sum(-1),
        }
        loss = np.square(residual, residual).reshape(*self.stack, -1).mean(-1)
        return loss.tolist(), np.concatenate(
            [gradient[name].reshape(*self.stack, -1) for name in w], -1
        )
