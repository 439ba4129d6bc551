"""Pure-Python reference implementation of the daily warehouse load, used to verify Spark output."""

from dataclasses import dataclass
from datetime import timedelta


def merge(history, snapshot, day, fingerprint_fn):
    """Merge a snapshot into SCD2 history rows of (key, ..., valid_from, valid_to, is_current)."""

    def is_current_for_key(version, key):
        return version[-1] and key is not None and version[0] == key

    changed_keys = {
        row[0]
        for row in snapshot
        for version in history
        if is_current_for_key(version, row[0])
        and fingerprint_fn(version[1:-3]) != fingerprint_fn(row[1:])
    }
    expiry_values = (day - timedelta(1), False)
    history = [
        old[:-2] + expiry_values if old[-1] and old[0] in changed_keys else old
        for old in history
    ]
    unmatched = [
        row
        for row in snapshot
        if not any(is_current_for_key(old, row[0]) for old in history)
    ]
    return history + [(*row, day, None, True) for row in unmatched]


def concatenated(values):
    return "".join("" if value is None else str(value) for value in values)


def parse_names(text):
    return {name.strip() for name in (text or "").split(", ")} - {""}


def assign_surrogate_keys(members, existing_keys):
    """Map members to surrogate keys, reusing existing keys and numbering new members in order."""
    new_members = [member for member in members if member not in existing_keys]
    new_keys = {
        member: key
        for key, member in enumerate(
            new_members, max(existing_keys.values(), default=0) + 1
        )
    }
    return {member: (existing_keys | new_keys)[member] for member in members}


@dataclass
class ReferenceWarehouse:
    history: list
    film_keys: dict
    actor_keys: dict
    genre_keys: dict

    def films(self):
        """Return the latest current version of each film, keyed by film ID."""

        def sort_key(version):
            return [(version[i] is not None, version[i]) for i in (7, 2, 0, 1, 4, 5, 6)]

        versions = (
            version
            for version in self.history
            if version[-1] and version[3] is not None
        )
        return {version[3]: version for version in sorted(versions, key=sort_key)}

    def run(self, day, landing):
        self.history = merge(self.history, landing, day, concatenated)
        films = self.films()
        sorted_film_ids = sorted(
            films, key=lambda film_id: (-films[film_id][7].toordinal(), film_id)
        )
        actors, genres = (
            {n for v in films.values() for n in parse_names(v[i])} for i in (6, 5)
        )
        self.film_keys = assign_surrogate_keys(sorted_film_ids, self.film_keys)
        self.actor_keys = assign_surrogate_keys(sorted(actors), self.actor_keys)
        self.genre_keys = assign_surrogate_keys(sorted(genres), self.genre_keys)

    def overview(self):
        for film_id, (
            _,
            title,
            release_date,
            _,
            _,
            genres,
            cast,
            *_,
        ) in self.films().items():
            actor_keys = [self.actor_keys[name] for name in parse_names(cast)]
            genre_keys = [self.genre_keys[name] for name in parse_names(genres)]
            yield (
                film_id,
                self.film_keys[film_id],
                title,
                int(release_date.strftime("%Y%m%d")),
                len(actor_keys),
                len(genre_keys),
                max(actor_keys, default=None),
                max(genre_keys, default=None),
            )
