"""The terms of the additive model: ``rating = mu + b_i + b_u + b_w + b_t + b_g``."""

from typing import NamedTuple

DEFAULT_LAMBDA = 5.0


class Effect(NamedTuple):
    """A model term with one value per level (distinct value) of the ``key`` column."""

    name: str
    key: str
    key_type: str
    term: str

    @property
    def support(self) -> str:
        """Name of the column holding each level's rating count."""
        return f"{self.name}_support"

    @property
    def has_null_level(self) -> bool:
        """Whether a null key is a valid level. Movies without genres share one; a null id or time is unknown."""
        return self.key == "genres"


MOVIE = Effect("movie", "movie_id", "bigint", "b_i")
USER = Effect("user", "user_id", "bigint", "b_u")
WEEK = Effect("week", "week_of_year", "int", "b_w")
TIME = Effect("time", "week_ts", "bigint", "b_t")
GENRE = Effect("genre", "genres", "string", "b_g")

# Listed in fitting order: each effect is fitted on the residuals of the preceding ones.
EFFECTS = (MOVIE, USER, WEEK, TIME, GENRE)


class Shrinkage(NamedTuple):
    """A model variant: the regularisation strength (lambda) of each effect, or None to exclude the effect.

    A level's value is ``residual sum / (count + lambda)``, so a lambda of zero gives the unregularised mean.
    """

    movie: float | None = None
    user: float | None = None
    week: float | None = None
    time: float | None = None
    genre: float | None = None

    @classmethod
    def shared(cls, lam: float = DEFAULT_LAMBDA) -> "Shrinkage":
        """Build the full model with a shared lambda. Calendar levels have many ratings each, so are not shrunk."""
        if lam < 0:
            raise ValueError(f"Lambda must not be negative, not {lam}")
        return cls(movie=lam, user=lam, week=0.0, time=0.0, genre=lam)

    @property
    def effects(self) -> tuple[Effect, ...]:
        """The effects that this variant uses."""
        return tuple(effect for effect in EFFECTS if self.of(effect) is not None)

    def of(self, effect: Effect) -> float | None:
        """Return the lambda for ``effect``."""
        return getattr(self, effect.name)

    def before(self, effect: Effect) -> "Shrinkage":
        """Return a copy with only the effects fitted before ``effect``."""
        return Shrinkage(*self[: EFFECTS.index(effect)])

    def through(self, effect: Effect) -> "Shrinkage":
        """Return a copy with only the effects up to and including ``effect``."""
        return Shrinkage(*self[: EFFECTS.index(effect) + 1])

    def without(self, *effects: Effect) -> "Shrinkage":
        """Return a copy that excludes the given effects."""
        return self._replace(**{effect.name: None for effect in effects})


FULL_MODEL = Shrinkage.shared()
UNSHRUNK = Shrinkage.shared(0.0)
BASELINE = FULL_MODEL.through(USER)
