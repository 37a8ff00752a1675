"""Naive row-by-row reference implementations used to verify the library's results."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import regex

MEANS = np.array([0.4914, 0.4822, 0.4465])
STDS = np.array([0.2470, 0.2434, 0.2616])


def table(data_dir, name):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def tokens(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}_]+|[^\p{Z}\t-\r]", (text or "").lower())


def token_counts(rows):
    return Counter(token for row in rows for token in tokens(row["text"]))


def build_word_ids(rows):
    return {
        word: word_id
        for word_id, (word, _) in enumerate(token_counts(rows).most_common(4998), 2)
    }


def encode(text, word_ids):
    return ([word_ids.get(token, 1) for token in tokens(text)] + [0] * 50)[:50]


def splitmix(state):
    while True:
        state = bits = (state + 0x9E3779B97F4A7C15) % 2**64
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % 2**64
        yield bits ^ bits >> 31


def edited(original, num_edits, seed, words):
    rng = splitmix(seed)
    result = list(original)
    edit_counts = [0, 0, 0]
    while sum(edit_counts) < num_edits and len(result) > 1:
        edit_type, pos, word_index = (
            next(rng) % bound for bound in (3, len(result), len(words))
        )
        result[pos : pos + 1] = ([words[word_index]], [], [result[pos]] * 2)[edit_type]
        edit_counts[edit_type] += 1
    return result, *edit_counts


def apply_swaps(original, num_swaps, seed):
    rng = splitmix(seed)
    result = list(original)
    n = len(original)
    for _ in range(num_swaps if n > 3 else 0):
        i = next(rng) % n
        j = (i + 1 + next(rng) % (n - 1)) % n
        result[i], result[j] = result[j], result[i]
    return result


def ngram_prediction(text, weights):
    unigrams = tokens(text)[:50]
    ngrams = unigrams + [
        f"{first} {second}" for first, second in zip(unigrams, unigrams[1:])
    ]
    return int(sum(weights.get(ngram, 0) for ngram in ngrams) > 0)


def accuracy_and_f1(labels, predictions):
    labels = np.array(labels)
    predictions = np.array(predictions)
    weighted_f1 = 0
    for label in set(labels):
        true_positives = np.sum((labels == label) & (predictions == label))
        if true_positives:
            precision = true_positives / np.sum(predictions == label)
            recall = true_positives / np.sum(labels == label)
            weighted_f1 += np.mean(labels == label) * 2 / (1 / precision + 1 / recall)
    return np.mean(labels == predictions), weighted_f1


def is_sound(image):
    pixels = image["pixels"] or []
    shape = (image["height"], image["width"], image["channels"])
    return (
        shape == (32, 32, 3) and len(pixels) == 3072 and set(pixels) <= set(range(256))
    )


def is_usable(image, split):
    return is_sound(image) and image["label"] in range(10) and image["split"] == split


def normalized(image):
    return (np.reshape(image["pixels"], (32, 32, 3)) / 255 - MEANS) / STDS


def softmax(logits):
    exp_logits = np.exp(logits - np.max(logits, -1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


class Network:
    """Reference forward pass for a single input, using weights loaded from Parquet."""

    def __init__(self, path, name):
        weights_df = (
            pq.read_table(path, filters=[("network", "=", name)])
            .sort_by("unit_no")
            .to_pandas()
        )
        self.layers = {}
        for layer, units in weights_df.groupby("layer"):
            self.layers[layer] = np.float64(np.stack(units.weights)), np.float64(
                units.bias
            )

    def linear(self, layer, x):
        weights, bias = self.layers[layer]
        return x @ weights.T + bias

    def rectified(self, layer, x):
        return np.maximum(self.linear(layer, x), 0)

    def convolved(self, layer, x):
        weights, output = self.layers[layer]
        kernels = weights.reshape(len(weights), 3, 3, -1)
        padded = np.pad(x, ((1, 1), (1, 1), (0, 0)))
        for i, j in np.ndindex(3, 3):
            output = (
                output + padded[i : i + len(x), j : j + len(x)] @ kernels[:, i, j].T
            )
        return np.maximum(output, 0)

    def pooled(self, layer, x):
        return (
            self.convolved(layer, x)
            .reshape(len(x) // 2, 2, len(x) // 2, 2, -1)
            .max((1, 3))
        )

    def norm(self, layer, x):
        gain, bias = self.layers[layer]
        centred = x - x.mean(1, keepdims=True)
        return centred / np.sqrt(x.var(1, keepdims=True) + 1e-5) * gain.ravel() + bias

    def dense(self, image):
        x = normalized(image).ravel()
        for layer in ("fc1", "fc2", "fc3"):
            x = self.rectified(layer, x)
        return softmax(self.linear("fc4", x))

    def conv(self, image):
        x = self.pooled("conv2", self.convolved("conv1", normalized(image)))
        x = self.pooled("conv4", self.convolved("conv3", x))
        return softmax(self.linear("fc2", self.rectified("fc1", x.ravel())))

    def transformer(self, token_ids):
        angles = np.outer(range(50), [10000 ** (-2 * i / 128) for i in range(64)])
        positional_encoding = np.stack([np.sin(angles), np.cos(angles)], -1).reshape(
            50, 128
        )
        x = self.layers["embedding"][0][token_ids] * np.sqrt(128) + positional_encoding
        for block in ("enc1", "enc2", "enc3"):
            heads = zip(
                *(
                    np.hsplit(self.linear(f"{block}_{projection}", x), 8)
                    for projection in "qkv"
                )
            )
            attention_output = np.hstack(
                [softmax(q @ k.T / 4) @ v for q, k, v in heads]
            )
            x = self.norm(
                f"{block}_norm1", x + self.linear(f"{block}_o", attention_output)
            )
            hidden = self.rectified(f"{block}_ff1", x)
            x = self.norm(f"{block}_norm2", x + self.linear(f"{block}_ff2", hidden))
        return softmax(self.linear("fc2", self.rectified("fc1", x[0])))
