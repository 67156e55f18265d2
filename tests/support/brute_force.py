"""What each job should return, computed with loops over plain Python rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from itertools import combinations, product
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import plain_geometry as geo
from tests.support.compare import ShapeMatcher, merged
from tests.support.plain_regions import find_regions
from tests.support.shapes import box

TAGS = {f"4-{number}" for number in (*range(281, 289), 306, 307, 312)}
LAYERS = """watersheds habitat_areas cutblocks harvest_authorities woodlots deferral_areas tenures
    watercourses project_layers roads road_buffers""".split()


class Feature(SimpleNamespace):
    """A row, with its first column as ``id``, its parsed ``shape``, and all its ``values``."""

    __hash__ = object.__hash__
    __eq__ = object.__eq__


def two(value: float | None) -> float | None:
    return None if value is None else math.floor(value * 100 + 0.5) / 100


def ha(square_metres: float | None) -> float | None:
    return None if square_metres is None else two(round(square_metres, 6) / 1e4)


def filter_valid(features: Iterable[Feature]) -> list[Feature]:
    return [feature for feature in features if feature.problem is None]


def shapes(features: Iterable[Feature]) -> list[geo.Shape]:
    return [feature.shape for feature in features]


def group_by(items: Iterable, key: Callable | str) -> dict:
    found = defaultdict(list)
    for item in items:
        found[getattr(item, key) if isinstance(key, str) else key(item)].append(item)
    return found


def pairs(
    left: Iterable[Feature], right: Iterable[Feature], within: float = 0.0
) -> list[tuple]:
    left, right = filter_valid(left), filter_valid(right)
    near = [
        (left[i], right[j])
        for i, j in geo.near_pairs(shapes(left), shapes(right), within)
    ]
    if within:
        return [(a, b) for a, b in near if geo.distance(a.shape, b.shape) <= within]
    return [(a, b) for a, b in near if geo.meets(a.shape, b.shape)]


def find_spatial_matches(
    left: list[Feature], right: Iterable[Feature], within: float = 0.0
) -> dict:
    found = {feature: [] for feature in left}
    for a, b in pairs(left, right, within):
        found[a].append(b)
    return found


def near(
    left: list[Feature], right: Iterable[Feature], within: float = 0.0
) -> list[Feature]:
    return [
        feature
        for feature, found in find_spatial_matches(left, right, within).items()
        if found
    ]


def overlap(a: Feature, b: Feature) -> float:
    return geo.shared_area(a.shape, b.shape)


def common_area(*features: Feature) -> float:
    west, _, east, _ = zip(*[feature.shape.box for feature in features])
    areas = (
        geo.overlay_areas(shapes(features), (max(west), min(east)))
        if max(west) < min(east)
        else {}
    )
    return areas.get(frozenset(range(len(features))), 0.0)


def covered_area(features: Iterable[Feature], zone: Feature | None = None) -> float:
    return geo.covered(shapes(features), zone and zone.shape)


def union(features: list[Feature]) -> tuple:
    whole = merged(shapes(features))
    return whole.area, len(geo.union_components(shapes(features))), whole


def current_versions(cutblocks: Iterable[Feature]) -> list[Feature]:
    def order(block):
        values = (
            block.updated_at,
            block.harvest_year,
            block.shape_wkt,
            block.data_source,
        )
        return [(value is not None, value) for value in values]

    return [max(versions, key=order) for versions in group_by(cutblocks, "id").values()]


def filter_recent(cutblocks: Iterable[Feature]) -> list[Feature]:
    return [block for block in cutblocks if (block.harvest_year or 0) >= 2016]


class Layers:
    """The tables of one folder as lists of features, and the selections that several jobs share."""

    def __init__(self, folder: str):
        self.folder = folder

    @cache
    def table(self, name: str) -> list[Feature]:
        features = []
        for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist():
            values = tuple(row.values())
            shape = geo.parse(values[-1])
            problem = (
                shape.problem
                if shape
                else "null" if values[-1] is None else "unreadable"
            )
            row |= {
                "id": values[0],
                "values": values,
                "shape": shape,
                "problem": problem,
            }
            features.append(
                Feature(
                    **row, wkb=shape and shape.wkb, area=None if problem else shape.area
                )
            )
        return features

    def __getattr__(self, name: str) -> list[Feature]:
        if name not in LAYERS:
            raise AttributeError(name)
        return self.table(name)

    def project(self, name: str) -> list[Feature]:
        return [
            feature for feature in self.project_layers if feature.layer_name == name
        ]

    @cached_property
    def aoi(self) -> list[Feature]:
        return sorted(self.project("aoi"), key=attrgetter("id"))[:1]

    @cached_property
    def harvested(self) -> list[Feature]:
        return filter_recent(self.cutblocks)

    @cached_property
    def pending(self) -> list[Feature]:
        return [
            a for a in self.harvest_authorities if a.life_cycle_status_code == "PENDING"
        ]

    @cached_property
    def current_woodlots(self) -> list[Feature]:
        true = [w for w in self.woodlots if w.feature_class_skey in (865, 866)]
        return [w for w in true if w.life_cycle_status_code not in (None, "RETIRED")]

    @cached_property
    def study_habitat(self) -> list[Feature]:
        return [h for h in self.habitat_areas if h.wha_tag in TAGS]

    @cached_property
    def study_watersheds(self) -> list[Feature]:
        return near(self.watersheds, self.study_habitat)

    @cached_property
    def distinct_roads(self) -> list[Feature]:
        return list({road.values: road for road in filter_valid(self.roads)}.values())


def _overlaps(blocks, block_columns, zones, zone_columns) -> set[tuple]:
    return {
        (*block_columns(b), *zone_columns(z), ha(b.area), ha(z.area), ha(overlap(b, z)))
        for b, z in pairs(blocks, zones)
    }


def _road_listing(roads, zones, zone_columns) -> set[tuple]:
    return {
        (*zone_columns(z), r.id, two(z.area / 1e6), two(r.shape.length / 1e3))
        for r, z in pairs(roads, zones)
    }


def _block_columns(cutblock):
    return cutblock.id, cutblock.harvest_year


def _label(authority):
    return (authority.map_label,)


def _habitat_columns(area):
    return area.wha_tag, area.feature_notes


def _id(feature):
    return (feature.id,)


def _woodlot_columns(woodlot):
    return *woodlot.values[1:5], ha(woodlot.area), *woodlot.values[5:9]


def woodlot_totals(woodlots, constraints) -> list[tuple]:
    totals = defaultdict(list)
    for woodlot, found in find_spatial_matches(woodlots, constraints).items():
        totals[woodlot.map_label, ha(woodlot.area)] += [
            ha(overlap(woodlot, c)) for c in found
        ]
    return [(*key, sum(shares) if shares else None) for key, shares in totals.items()]


class BruteForce(Layers):
    """One method per job, named like it, that returns its rows."""

    def harvested_habitat_overlap(self):
        return _overlaps(
            self.harvested, _block_columns, self.habitat_areas, _habitat_columns
        )

    def harvested_watershed_overlap(self):
        return _overlaps(self.harvested, _block_columns, self.watersheds, _id)

    def pending_habitat_overlap(self):
        return _overlaps(self.pending, _label, self.habitat_areas, _habitat_columns)

    def pending_watershed_overlap(self):
        return _overlaps(self.pending, _label, self.watersheds, _id)

    def habitat_road_listing(self):
        return _road_listing(self.roads, self.habitat_areas, _habitat_columns)

    def watershed_road_listing(self):
        return _road_listing(self.roads, self.watersheds, _id)

    def habitat_disturbance_study(self):
        columns = (
            "id year label road tag notes watershed ctb wha wsh shared sqkm km".split()
        )
        mask = self.study_watersheds
        zones = {
            "wha": (self.study_habitat, _habitat_columns, "tag notes", "wha"),
            "wshd": (mask, _id, "watershed", "wsh"),
        }
        for zone, (layer, describe, names, area) in zones.items():
            harvested = _overlaps(
                near(self.harvested, mask), _block_columns, layer, describe
            )
            approved = _overlaps(near(self.pending, mask), _label, layer, describe)
            roads = _road_listing(self.roads, layer, describe)
            for analysis, rows, filled in [
                ("ctb_harvested", harvested, f"id year {names} ctb {area} shared"),
                ("ctb_approved", approved, f"label {names} ctb {area} shared"),
                ("road_density", roads, f"{names} road sqkm km"),
            ]:
                for row in rows:
                    yield f"{analysis}_{zone}", *map(
                        dict(zip(filled.split(), row)).get, columns
                    )

    def watersheds_touching_habitat(self):
        return map(_id, self.study_watersheds)

    def extract_habitat_areas(self):
        return [(*_habitat_columns(h), h.wkb) for h in self.study_habitat]

    def extract_watersheds(self):
        return [(w.id, w.wkb) for w in self.study_watersheds]

    def extract_harvested_cutblocks(self):
        return [
            (*_block_columns(c), c.wkb)
            for c in near(self.harvested, self.study_watersheds)
        ]

    def extract_pending_authorities(self):
        return [(a.map_label, a.wkb) for a in near(self.pending, self.study_watersheds)]

    def extract_watercourses(self):
        return [(w.id, w.wkb) for w in near(self.watercourses, self.study_watersheds)]

    def dissolve_study_mask(self):
        mask = self.study_watersheds
        return [(len(mask), *(union(mask) if mask else [None] * 3))]

    def extract_aoi(self):
        return [(a.id, a.srid, a.wkb) for a in self.aoi]

    def extract_woodlots(self):
        return [
            (*_woodlot_columns(w), w.wkb)
            for w in near(self.current_woodlots, self.aoi, 500)
        ]

    def extract_deferral_areas(self):
        return [(d.id, d.wkb) for d in near(self.deferral_areas, self.aoi, 5000)]

    def woodlot_listing(self):
        return map(_woodlot_columns, self.current_woodlots)

    def woodlot_deferral_listing(self):
        for w, found in find_spatial_matches(
            self.current_woodlots, self.deferral_areas
        ).items():
            for deferral in [(d.id, ha(overlap(w, d))) for d in found] or [
                (None, None)
            ]:
                yield w.id, w.map_label, *deferral

    def woodlot_deferral_totals(self):
        return woodlot_totals(self.current_woodlots, self.deferral_areas)

    def woodlot_retention_totals(self):
        return woodlot_totals(self.current_woodlots, self.project("habitat_retention"))

    def woodlot_overlap_report(self):
        woodlots = near(self.current_woodlots, self.aoi, 500)
        yield from (
            ("wdlts", False, *_woodlot_columns(w), None, None) for w in woodlots
        )
        yield "wdlts", True, "Total", *[None] * 10
        for sheet, constraints, direction in [
            ("wdlts_ofd", near(self.deferral_areas, self.aoi, 5000), 1),
            ("wdlts_fhrw", self.project("habitat_retention"), -1),
        ]:
            rows = [(False, *row) for row in woodlot_totals(woodlots, constraints)]
            known = [row[-1] for row in rows if row[-1] is not None]
            rows.append((True, "Total", None, sum(known) if known else None))
            for is_total, label, area, total in rows:
                totals = (total, None)[::direction]
                yield sheet, is_total, *[None] * 3, label, area, *[None] * 4, *totals

    def sql_overlay_analyses(self):
        for row in self.harvested_habitat_overlap():
            yield "ctb_harvested_wha", *row, None, None, None
        for row in self.woodlot_deferral_totals():
            yield "wdlts_ofd", *[None] * 7, *row

    def sql_build_layers(self):
        pending = [
            a for a in self.harvest_authorities if a.life_cycle_status_code == "PENDING"
        ]
        found = pairs(pending, self.project("habitat_retention"))
        for label, own in group_by(found, lambda pair: pair[0].map_label).items():
            permits, habitat = map(set, zip(*own))
            area = float(
                covered_area(permits)
                + covered_area(habitat)
                - covered_area(permits | habitat)
            )
            yield label, len(own), area, ShapeMatcher(
                area, within=(merged(shapes(permits)).bounds,)
            )

    def export_district_shapefiles(self):
        for w in self.woodlots:
            texts = w.admin_district_code, w.map_label, w.client_number, w.client_name
            cells = [(text or "").encode()[:254] for text in texts]
            cut = [cell.decode(errors="ignore").rstrip(" ") or None for cell in cells]
            shape = [None] * 4
            if not w.problem:
                rings = list(map(len, w.shape.polygons))
                shape = len(rings), sum(rings) - len(rings), w.area, merged([w.shape])
            yield w.id, *cut, w.feature_class_skey, *shape

    def overlay_intersection(self):
        for w, d in pairs(self.woodlots, self.deferral_areas):
            area = overlap(w, d)
            border = geo.border_length(w.shape, d.shape)
            shape = ShapeMatcher(
                float(area), None if area else border, within=(w.shape.box, d.shape.box)
            )
            yield w.id, d.id, 2 if area else 1 if border else 0, ha(area), shape

    def woodlots_near_draft_habitat(self):
        found = pairs(self.project("draft_habitat"), self.woodlots, 500)
        return [(d.id, w.id, two(geo.distance(d.shape, w.shape))) for d, w in found]

    def woodlot_net_constraints(self):
        woodlots = filter_valid(self.current_woodlots)
        deferred = find_spatial_matches(woodlots, self.deferral_areas)
        retained = find_spatial_matches(woodlots, self.project("habitat_retention"))
        for w in woodlots:
            both = covered_area(deferred[w] + retained[w], w)
            areas = (
                w.area,
                covered_area(deferred[w], w),
                covered_area(retained[w], w),
                both,
                w.area - both,
            )
            yield w.id, w.map_label, *map(ha, areas)

    def draft_habitat_holder_impact(self):
        drafts = find_spatial_matches(
            filter_valid(self.current_woodlots), self.project("draft_habitat")
        )
        for holder, held in group_by(drafts, "client_number").items():
            met = [draft for woodlot in held for draft in drafts[woodlot]]
            affected = covered_area(held) + covered_area(met) - covered_area(held + met)
            count = sum(bool(drafts[woodlot]) for woodlot in held)
            yield holder, len(held), count, ha(covered_area(held)), ha(affected)

    def screen_all_aois(self):
        woodlots = find_spatial_matches(self.project("aoi"), self.current_woodlots, 500)
        deferrals = find_spatial_matches(self.project("aoi"), self.deferral_areas, 5000)
        for aoi, found in woodlots.items():
            yield aoi.id, len(found), sum(ha(w.area) for w in found) + 0.0, len(
                deferrals[aoi]
            )

    def validate_shapes(self):
        return [
            (name, f.id, f.problem)
            for name in LAYERS
            for f in self.table(name)
            if f.problem
        ]

    def measure_features(self):
        for name in ("tenures", "habitat_areas", "watercourses"):
            for f in self.table(name):
                if f.problem:
                    yield name, f.id, None, None, None
                else:
                    yield name, f.id, ha(f.area), two(f.area / 1e6), two(
                        f.shape.length / 1e3
                    )

    def find_repeated_shapes(self):
        for copies in group_by(
            filter_valid(self.deferral_areas), lambda d: str(d.shape.members)
        ).values():
            kept, *others = sorted(copy.id for copy in copies)
            yield from ((other, kept, len(copies)) for other in others)

    def deferral_self_overlaps(self):
        for a, b in pairs(self.deferral_areas, self.deferral_areas):
            if a.id < b.id and ha(overlap(a, b)) > 0:
                yield a.id, b.id, ha(a.area), ha(b.area), ha(overlap(a, b))

    def watershed_neighbours(self):
        for a, b in pairs(self.watersheds, self.watersheds):
            if a.id < b.id:
                yield a.id, b.id, two(geo.border_length(a.shape, b.shape)), ha(
                    overlap(a, b)
                )

    def cutblocks_outside_watersheds(self):
        for block, found in find_spatial_matches(
            filter_valid(self.cutblocks), self.watersheds
        ).items():
            outside = ha(block.area - covered_area(found, block))
            if outside > 0 or not found:
                yield *_block_columns(block), len(found), ha(block.area), outside

    def watershed_disturbance_footprint(self):
        zones = filter_valid(self.watersheds)
        cut, road, planned = (
            find_spatial_matches(zones, covers)
            for covers in (self.harvested, self.road_buffers, self.pending)
        )
        for w in zones:
            covers = cut[w], road[w], cut[w] + road[w], cut[w] + road[w] + planned[w]
            yield w.id, ha(w.area), *[
                ha(covered_area(features, w)) for features in covers
            ]

    def watershed_harvest_by_year(self):
        dated = [block for block in self.cutblocks if block.harvest_year is not None]
        for w, blocks in find_spatial_matches(
            filter_valid(self.watersheds), dated
        ).items():
            areas = [
                ({blocks[number - 1].harvest_year for number in key - {0}}, area)
                for key, area in geo.overlay_areas(shapes([w, *blocks])).items()
                if key > {0}
            ]
            for year in {block.harvest_year for block in blocks}:
                then = sum(area for years, area in areas if year in years)
                so_far = sum(area for years, area in areas if min(years) <= year)
                yield w.id, year, ha(then), ha(so_far)

    def top_pending_watersheds(self):
        for district, authorities in group_by(
            self.pending, "admin_district_code"
        ).items():
            ranking = sorted(
                (
                    -ha(covered_area(found, w)),
                    w.id,
                    len({a.map_label for a in found} - {None}),
                )
                for w, found in find_spatial_matches(
                    self.watersheds, authorities
                ).items()
                if found
            )
            for rank, (area, watershed, permits) in enumerate(ranking[:10], 1):
                yield district, rank, watershed, -area, permits

    def authority_main_watershed(self):
        for a, found in find_spatial_matches(
            self.harvest_authorities, self.watersheds
        ).items():
            main = min(found, key=lambda w: (-ha(overlap(a, w)), w.id), default=None)
            yield a.id, len(found), main and main.id, main and ha(overlap(a, main))

    def covered_shares(self, covers: list[Feature]) -> dict[int, float]:
        found = find_spatial_matches(filter_valid(self.watersheds), covers)
        return {
            w.id: covered_area(features, w) / w.area for w, features in found.items()
        }

    def flatten_harvest_years(self):
        dated = [
            block
            for block in filter_valid(self.cutblocks)
            if block.harvest_year is not None
        ]
        blocks_of = group_by(dated, "shape")
        gross, latest = Counter(), Counter()
        for group in geo.cluster_by_bbox(list(blocks_of)):
            for key, area in geo.overlay_areas(group).items():
                years = {
                    block.harvest_year
                    for number in key
                    for block in blocks_of[group[number]]
                }
                gross.update(dict.fromkeys(years, area))
                latest[max(years)] += area
        return [(year, ha(gross[year]), ha(latest[year])) for year in gross]

    def harvest_grid(self):
        cells = defaultdict(list)
        for shape in shapes(filter_valid(self.harvested)):
            west, south, east, north = (math.floor(side / 1000) for side in shape.box)
            for x in range(west, east + 1):
                for y in range(south, north + 1):
                    cells[x, y].append(shape)
        for (x, y), blocks in cells.items():
            area = geo.covered(blocks, geo.parse(box(1000 * x, 1000 * y, 1000, 1000)))
            if area >= 1:
                yield x, y, area

    def harvest_patches(self):
        blocks = group_by(filter_valid(self.harvested), "id")
        links = [(a.id, b.id) for a, b in pairs(self.harvested, self.harvested)]
        for patch in geo.groups(blocks, links):
            area = ha(
                covered_area([version for block in patch for version in blocks[block]])
            )
            yield from ((block, min(patch), len(patch), area) for block in patch)

    def dissolve_habitat_by_tag(self):
        habitats = group_by(filter_valid(self.habitat_areas), "wha_tag")
        return [(tag, len(areas), *union(areas)) for tag, areas in habitats.items()]

    def habitat_intact_area(self):
        disturbed = find_spatial_matches(
            filter_valid(self.habitat_areas), self.harvested + self.road_buffers
        )
        for h, found in disturbed.items():
            intact = h.area - covered_area(found, h)
            yield h.id, h.wha_tag, ha(h.area), ha(intact), ShapeMatcher(
                intact, within=(h.shape.box,)
            )

    def reconcile_harvest_authorities(self):
        states = "ACTIVE", "RETIRED"
        issued = [
            a for a in self.harvest_authorities if a.life_cycle_status_code in states
        ]
        blocks = {
            b: (b.id, b.harvest_year, ha(b.area)) for b in filter_recent(self.cutblocks)
        }
        permits = {a: (a.id, a.map_label, ha(a.area)) for a in issued}
        matches = [
            (b, a) for b, a in pairs(blocks, permits) if ha(overlap(b, a)) >= 0.1
        ]
        for b, a in matches:
            yield *blocks[b], *permits[a], ha(overlap(b, a)), "matched"
        for b in blocks.keys() - {b for b, _ in matches}:
            yield *blocks[b], *[None] * 4, (
                "unusable shape" if b.problem else "no authority"
            )
        for a in permits.keys() - {a for _, a in matches}:
            yield *[None] * 3, *permits[a], None, (
                "unusable shape" if a.problem else "no harvest"
            )

    def roadless_habitat(self):
        roads = find_spatial_matches(filter_valid(self.habitat_areas), self.roads, 500)
        return [
            (h.id, h.wha_tag, ha(h.area)) for h, found in roads.items() if not found
        ]

    def road_footprint_pieces(self):
        for key, buffers in group_by(
            filter_valid(self.road_buffers), "integrated_road_class_num"
        ).items():
            pieces = map(merged, geo.union_components(shapes(buffers)))
            yield from ((key, piece.area, piece) for piece in pieces)

    def dissolve_road_buffers(self):
        series = [
            b
            for b in filter_valid(self.road_buffers)
            if (b.map_tile or "").startswith("114")
        ]
        classes = group_by(series, lambda buffer: buffer.values[1:5])
        return [(*key, *union(buffers)) for key, buffers in classes.items()]

    def clip_roads_to_aoi(self):
        for road, aoi in pairs(self.roads, self.aoi):
            inside = geo.length_inside(road.shape, [aoi.shape])
            clipped = ShapeMatcher(
                length=inside, within=(road.shape.box, aoi.shape.box)
            )
            yield road.id, two(road.shape.length), two(inside), clipped

    def watershed_road_density(self):
        for w, roads in find_spatial_matches(
            filter_valid(self.watersheds), self.distinct_roads
        ).items():
            km = sum(geo.length_inside(road.shape, [w.shape]) for road in roads) / 1e3
            yield w.id, w.area / 1e6, len({road.id for road in roads}), km, km / (
                w.area / 1e6
            )

    def roads_per_habitat(self) -> dict[str, dict]:
        found = defaultdict(lambda: defaultdict(list))
        for road, habitat in pairs(self.distinct_roads, self.habitat_areas):
            if habitat.wha_tag is not None:
                found[habitat.wha_tag][road].append(habitat.shape)
        return found

    def habitat_road_density(self):
        habitats = group_by(filter_valid(self.habitat_areas), "wha_tag")
        for tag, met in self.roads_per_habitat().items():
            area = covered_area(habitats[tag]) / 1e6
            for road_class, roads in group_by(met, "integrated_road_class_num").items():
                km = (
                    sum(geo.length_inside(road.shape, met[road]) for road in roads)
                    / 1e3
                )
                yield tag, road_class, area, km, km / area

    def road_networks(self):
        roads = group_by(self.distinct_roads, "id")
        at_end = {}
        links = [
            (road.id, at_end.setdefault(tuple(end), road.id))
            for road in self.distinct_roads
            for line in road.shape.lines
            for end in (line[0], line[-1])
        ]
        for network in geo.groups(roads, links):
            metres = sum(row.shape.length for road in network for row in roads[road])
            yield min(network), len(network), metres / 1e3

    def nearest_road_to_authority(self):
        best, reach = {}, 250
        while filter_valid(self.roads) and (
            left := [a for a in filter_valid(self.pending) if a not in best]
        ):
            for a, roads in find_spatial_matches(left, self.roads, reach + 1).items():
                found = [
                    (two(geo.distance(a.shape, road.shape)), road.id) for road in roads
                ]
                if found and min(found)[0] <= reach:
                    best[a] = min(found)
            reach *= 2
        return [(a.id, *best.get(a, (None, None))[::-1]) for a in self.pending]

    def road_watercourse_crossings(self):
        shared = defaultdict(set)
        for watercourse, road in pairs(self.watercourses, self.roads):
            shared[watercourse.id, road.id].update(
                geo.edge_intersections(watercourse.shape, road.shape)
            )
        for key, found in shared.items():
            parts = [
                geo.Shape(2, [(2, [list(map(float, end)) for end in ends])])
                for ends in found
            ]
            places = geo.groups(
                parts, (p for p in combinations(parts, 2) if geo.meets(*p))
            )
            yield *key, len(places), *map(float, min(found)[0])

    def logged_watercourse_length(self):
        cut = find_spatial_matches(self.watercourses, self.harvested)
        for w, lines in find_spatial_matches(
            filter_valid(self.watersheds), self.watercourses
        ).items():
            whole = sum(geo.length_inside(line.shape, [w.shape]) for line in lines)
            logged = sum(
                geo.length_inside(line.shape, [w.shape], shapes(cut[line]))
                for line in lines
                if cut[line]
            )
            yield w.id, two(whole), two(logged)

    def downstream_of_harvest(self):
        starting = group_by(
            filter_valid(self.watercourses), lambda line: line.shape.vertices[0]
        )
        front = {line: line.id for line in near(self.watercourses, self.harvested)}
        reached, hops = set(), 0
        while front:
            yield from ((line.id, hops, origin) for line, origin in front.items())
            reached.update(front)
            below = {}
            for line, origin in front.items():
                for lower in set(starting[line.shape.vertices[-1]]) - reached:
                    below[lower] = min(origin, below.get(lower, origin))
            front, hops = below, hops + 1

    def load_moorage_applications(self):
        unit = "VI - LAND MGMNT - VANCOUVER ISLAND SERVICE REGION"
        for t in self.tenures:
            if t.values[4:7] == ("PRIVATE MOORAGE", "APPLICATION", unit):
                stated = t.tenure_area_in_hectares
                area = stated and stated.quantize(Decimal("0.01"), ROUND_HALF_UP)
                yield t.crown_lands_file, t.tenure_status, area, t.wkb

    def tenure_conflict_report(self):
        applications = [t for t in self.tenures if t.tenure_stage == "APPLICATION"]
        names = (
            "habitat_areas",
            "woodlots",
            "deferral_areas",
            "harvest_authorities",
            "tenures",
        )
        conflicts = [
            (a.id, name, other.id, "conflict", overlap(a, other))
            for name in names
            for a, other in pairs(applications, self.table(name))
            if a is not other
        ]
        in_conflict = {row[0] for row in conflicts}
        return conflicts + [
            (a.id, None, None, "unchecked" if a.problem else "clear", None)
            for a in applications
            if a.id not in in_conflict
        ]

    def tenure_area_audit(self):
        by_purpose = attrgetter("responsible_business_unit", "tenure_subpurpose")
        for key, tenures in group_by(self.tenures, by_purpose).items():
            areas = [
                (t.tenure_area_in_hectares, t.area / 1e4) for t in filter_valid(tenures)
            ]
            rows = [(s, m, abs(float(s) - m)) for s, m in areas if s is not None]
            yield *key, len(tenures), len(rows), *(
                list(map(sum, zip(*rows))) or [None] * 3
            )

    def _ingested(self, features):
        for f in features:
            yield *f.values[:-1], *(
                f.shape.box if f.shape and f.shape.paths else [None] * 4
            ), f.wkb

    def ingest_wkt_layer(self):
        return self._ingested(self.cutblocks)

    def ingest_wkb_layer(self):
        return self._ingested(self.roads)

    def profile_layers(self):
        types = {
            "int64": "bigint",
            "int32": "int",
            "decimal128(18, 4)": "decimal(18,4)",
        }
        for name in ("watersheds", "cutblocks", "woodlots", "tenures", "roads"):
            *fields, _ = pq.read_table(f"{self.folder}/{name}.parquet").schema
            columns = [
                (f.name, types.get(str(f.type), str(f.type).split("[")[0]))
                for f in fields
            ]
            rows = [(*f.values[:-1], f.wkb) for f in self.table(name)]
            for at, (column, kind) in enumerate([*columns, ("geometry", "geometry")]):
                yield name, column, at + 1, kind, len(rows), sum(
                    row[at] is None for row in rows
                )

    def spatial_layout_search(self):
        window = Feature(
            shape=geo.parse(box(404_000, 352_000, 10_000, 6000)), problem=None
        )
        return [
            (road.id, road.map_tile, road.wkb) for road in near(self.roads, [window])
        ]

    def diff_cutblock_extracts(self):
        def vertices(block):
            return block.shape.polygons if block.shape else []

        cutoff = datetime(2024, 7, 1, tzinfo=timezone.utc)
        early = [
            c for c in self.cutblocks if c.updated_at is None or c.updated_at < cutoff
        ]
        old, new = (
            {c.id: c for c in filter_recent(current_versions(s))}
            for s in (early, self.cutblocks)
        )
        for key in old.keys() | new.keys():
            years = [
                key in edition and edition[key].harvest_year or None
                for edition in (old, new)
            ]
            if None in years:
                yield key, "added" if key in new else "removed", *years, None
            elif (moved := vertices(old[key]) != vertices(new[key])) or years[
                0
            ] != years[1]:
                yield key, "changed", *years, moved

    def spatial_sql_batch(self):
        for value, roads in group_by(filter_valid(self.roads), "road_surface").items():
            yield "road_km", value, len(roads), sum(
                road.shape.length for road in roads
            ) / 1e3
        for value, woodlots in group_by(
            filter_valid(self.woodlots), "admin_district_code"
        ).items():
            yield "woodlot_ha", value, len(woodlots), covered_area(woodlots) / 1e4
        for value, tenures in group_by(
            near(self.tenures, self.aoi, 500), "tenure_status"
        ).items():
            yield "near_aoi", value, len(tenures), sum(
                tenure.area for tenure in tenures
            ) / 1e4

    def stream_habitat_harvest_alerts(self):
        found = pairs(self.harvested, self.habitat_areas)
        return {
            (*_block_columns(c), h.id, h.wha_tag, ha(overlap(c, h))) for c, h in found
        }

    def stream_pending_area_by_month(self):
        totals = defaultdict(list)
        for a, w in pairs([a for a in self.pending if a.status_at], self.watersheds):
            totals[a.status_at.date().replace(day=1), w.id].append(ha(overlap(a, w)))
        return [(*key, len(areas), sum(areas)) for key, areas in totals.items()]

    def stream_current_harvest_totals(self):
        counting = filter_recent(current_versions(self.cutblocks))
        for w, blocks in find_spatial_matches(self.watersheds, counting).items():
            if blocks:
                yield w.id, len(blocks), sum(ha(overlap(block, w)) for block in blocks)

    def stream_dissolve_by_tile(self):
        tiles = group_by(filter_valid(self.road_buffers), "map_tile")
        return [
            (tile, len(buffers), *union(buffers)) for tile, buffers in tiles.items()
        ]

    def sql_multi_layer_overlay(self):
        tagged = [
            habitat for habitat in self.habitat_areas if habitat.wha_tag is not None
        ]
        zones = find_spatial_matches(self.pending, self.watersheds)
        deferrals = find_spatial_matches(self.pending, self.deferral_areas)
        for a, h in pairs(self.pending, tagged):
            for w in zones[a]:
                if shared := ha(common_area(a, h, w)):
                    areas = list(
                        filter(
                            None, (ha(common_area(a, h, w, d)) for d in deferrals[a])
                        )
                    )
                    names = a.id, h.id, w.id, a.map_label, h.wha_tag
                    yield *names, shared, len(areas), sum(areas) or None

    def sql_unroaded_harvest(self):
        roads = find_spatial_matches(
            near(self.pending, self.study_watersheds), self.roads, 500
        )
        for a, w in pairs(
            [a for a, found in roads.items() if not found], self.watersheds
        ):
            yield a.id, a.map_label, w.id, ha(overlap(a, w))

    def dissolve_road_network(self):
        buffers = sorted(
            filter_valid(self.road_buffers), key=attrgetter("id"), reverse=True
        )
        names = {
            p: (b.id, member)
            for b in buffers
            for member, p in enumerate(b.shape.pieces, 1)
        }
        for piece in geo.union_components(shapes(buffers)):
            name = min(map(names.get, piece))
            area = geo.covered(piece)
            cells = defaultdict(list)
            for polygon in piece:
                west, south, east, north = (
                    math.floor(side / 2500) for side in polygon.box
                )
                for cell in product(range(west, east + 1), range(south, north + 1)):
                    cells[cell].append(polygon)
            for (x, y), polygons in cells.items():
                square = geo.parse(box(2500 * x, 2500 * y, 2500, 2500))
                if inside := geo.covered(polygons, square):
                    yield *name, x, y, inside, area, ShapeMatcher(
                        inside, within=(square.box,)
                    )

    def road_class_footprints(self):
        for kind, own in group_by(
            filter_valid(self.road_buffers), "integrated_road_class_num"
        ).items():
            areas = list(map(geo.covered, geo.union_components(shapes(own))))
            yield kind, sum(areas), len(areas), max(areas)

    def land_blocks(self):
        land = filter_valid(self.watersheds)
        covers = filter_valid(self.road_buffers + self.harvested)
        for area, bounds, held in find_regions(
            shapes(land + covers), lambda at: max(at) < len(land)
        ):
            if area >= 1:
                yield min(land[position].id for position in held), len(
                    held
                ), area, *bounds

    def repair_polygon_layers(self):
        for name in set(LAYERS) - {"roads", "watercourses"}:
            for feature in self.table(name):
                if feature.problem == "invalid":
                    areas = [piece.area for piece in find_regions([feature.shape])]
                    yield name, feature.id, sum(areas) + 0.0, len(areas), ShapeMatcher(
                        sum(areas) + 0.0
                    )
