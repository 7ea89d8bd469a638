"""Declarative chat templates: turn markers, loss masking and valid role order."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

# Initial state of the state machine. After each turn, the state is that turn's role.
START_STATE = None


@dataclass(frozen=True)
class TurnMarkers:
    """A turn's delimiters, and whether its text and closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format, with a finite-state machine that defines the valid turn order.

    ``transitions`` lists the roles that may follow each state, and ``final`` the roles that may end
    a conversation. Roles missing from ``marks`` fall back to ``other``, whose opening contains a
    ``{role}`` placeholder. Every marker must contain one of the ``controls``, which are escaped
    wherever they appear in a text or role.
    """

    marks: Mapping[str, TurnMarkers]
    other: TurnMarkers
    controls: tuple[str, ...]
    beginning: str = ""
    separator: str = ""
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        before_role, _, after_role = self.other.opening.partition("{role}")
        openings = [markers.opening for markers in self.marks.values()] + [before_role]
        closings = [markers.closing for markers in (*self.marks.values(), self.other)]
        for marker in (*openings, *closings, after_role):
            if not any(control in marker for control in self.controls):
                raise ValueError(f"the marker {marker!r} holds no control string")
        if sum(
            left.startswith(right) for left, right in product(openings, repeat=2)
        ) > len(openings):
            raise ValueError("one opening marker begins with another")
        entities = {_to_char_entity(token) for token in self.escapes}
        for control, other in product(self.controls, {*self.controls, *entities}):
            if _strings_overlap(control, other) or _strings_overlap(other, control):
                raise ValueError(
                    f"{control!r} overlaps {other!r}, so a text could complete it"
                )

    @property
    def escapes(self) -> dict[str, str]:
        """Ordered replacements that escape each token's first character as a numeric entity."""
        return {
            token: _to_char_entity(token) + token[1:] for token in ("&", *self.controls)
        }


def _to_char_entity(token: str) -> str:
    return f"&#{ord(token[0])};"


def _strings_overlap(left: str, right: str) -> bool:
    is_substring = left != right and left in right
    return is_substring or any(right.startswith(left[n:]) for n in range(1, len(left)))


INSTRUCTION_TAGS = ChatTemplate(
    marks={
        "system": TurnMarkers("[SYS] ", " [/SYS]"),
        "user": TurnMarkers("[INST] ", " [/INST]"),
        "assistant": TurnMarkers("[REPLY] ", "</s>", loss=True),
        "tool": TurnMarkers("[TOOL] ", " [/TOOL]"),
    },
    other=TurnMarkers("[ROLE]{role}[TEXT] ", " [/TEXT]"),
    controls=(
        *("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[TEXT]", "[/TEXT]"),
    ),
    beginning="<s>",
)

CHAT_MARKUP = ChatTemplate(
    marks={
        "system": TurnMarkers("<|im_start|>system\n", "<|im_end|>"),
        "user": TurnMarkers("<|im_start|>user\n", "<|im_end|>"),
        "assistant": TurnMarkers(
            "<|im_start|>assistant\n", "<|im_end|>", loss=True, loss_on_closing=True
        ),
        "tool": TurnMarkers("<|im_start|>tool\n", "<|im_end|>"),
    },
    other=TurnMarkers("<|im_start|>name={role}<|im_sep|>", "<|im_end|>"),
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    separator="\n",
)
