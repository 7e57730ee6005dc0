import os

import numpy as np

from ledgerlens.functions.scoring import CLUSTER_NAMES
from ledgerlens.plans import queries


def test_segmentation_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    z = queries.standardize_rfm(spark, folder).toPandas().set_index("customer_id")
    seg = queries.segment_customers(spark, folder).toPandas().set_index("customer_id")
    sweep = sorted((r.k, r.inertia, r.silhouette) for r in queries.k_sweep(spark, folder).collect())
    best = max(s for _, _, s in sweep)
    best_k = min(k for k, _, s in sweep if s == best)
    chosen = max(best_k, 3)
    assert queries.select_k(spark, folder).first().asDict() == {"best_k": best_k, "chosen_k": chosen}
    assert sorted(seg.cluster.unique()) == list(range(chosen))
    assert len(seg) == len(z)
    pts = z.loc[seg.index, ["z_recency", "z_log_frequency", "z_log_monetary"]].to_numpy()
    lab = seg.cluster.to_numpy()
    means = np.vstack([pts[lab == c].mean(axis=0) for c in range(chosen)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(lab)), lab] <= d.min(axis=1) + 1e-9).all()
    inertia = d[np.arange(len(lab)), lab].sum()
    assert abs(inertia - dict((k, i) for k, i, _ in sweep)[chosen]) <= 1e-6 * max(1.0, inertia)
    names = {r.cluster: (r.value_rank, r.segment_name) for r in queries.name_clusters(spark, folder).collect()}
    order = sorted(names, key=lambda c: (names[c][0], c))
    assert [names[c][1] for c in order] == CLUSTER_NAMES[:chosen]
    assert all(seg.loc[seg.cluster == c, "segment_name"].eq(names[c][1]).all() for c in names)
    assert all(-1 <= s <= 1 for _, _, s in sweep)
