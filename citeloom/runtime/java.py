"""A minimal JNI bridge for calling Java methods from a Python task.

PySpark tasks cannot call classes in the executor's JVM. Like Hadoop's C client (libhdfs), the worker
therefore starts a small in-process JVM on first use. This does not open any ports.
"""

import ctypes
import os
import re
import shutil
import struct
from collections.abc import Sequence
from ctypes import byref, c_bool, c_int32, c_int64, c_void_p
from pathlib import Path
from threading import get_ident
from typing import Any

# Indexes into the JNI function tables for the functions used here, followed by the JNI version (10).
_JNI_FUNCTION_INDEXES = {
    "AttachCurrentThread": 4,
    "FindClass": 6,
    "ExceptionOccurred": 15,
    "ExceptionClear": 17,
    "DeleteLocalRef": 23,
    "NewObjectA": 30,
    "GetObjectClass": 31,
    "IsInstanceOf": 32,
    "GetMethodID": 33,
    "CallObjectMethodA": 36,
    "CallBooleanMethodA": 39,
    "CallLongMethodA": 54,
    "CallVoidMethodA": 63,
    "GetStaticMethodID": 113,
    "CallStaticObjectMethodA": 116,
    "CallStaticVoidMethodA": 143,
    "NewString": 163,
    "GetStringLength": 164,
    "GetArrayLength": 171,
    "NewObjectArray": 172,
    "SetObjectArrayElement": 174,
    "NewByteArray": 176,
    "GetByteArrayRegion": 200,
    "SetByteArrayRegion": 208,
    "GetStringRegion": 220,
}
_JNI_VERSION = 0xA0000

# Java primitive type -> (method descriptor code, C type).
_PRIMITIVES = {
    "void": ("V", None),
    "boolean": ("Z", c_bool),
    "int": ("I", c_int32),
    "long": ("J", c_int64),
}

_DEFAULT_IMPORTS = (
    "java.lang.Object",
    "java.lang.String",
    "java.io.FileNotFoundException",
    "java.io.IOException",
)
_EXCEPTION_MAP = {
    "FileNotFoundException": FileNotFoundError,
    "IOException": OSError,
    "Object": RuntimeError,
}

# The JVM shares the worker's stack and must not override its signal handlers.
_JVM_OPTIONS = ("-Xmx512m", "-Xss8m", "-Xrs", "-XX:+UseSerialGC", "-XX:-UsePerfData")


class JavaObject:
    """A reference to a Java object or class. Call it with a signature such as `long getLen()` to invoke that method.

    Strings and byte arrays are converted in both directions. An `IOException` is raised as an `OSError`.
    """

    def __init__(self, java: "Java", reference: int):
        self._java = java
        self._as_parameter_ = c_void_p(reference)

    def __call__(self, signature: str, *args: object) -> Any:
        return self._java.call(self, signature, args)

    def __del__(self) -> None:
        self._java.release(self)


class Java:
    """The calling thread's handle to the in-process JVM. Signatures refer to `imports` by simple class name."""

    def __init__(self, class_path: Sequence[str], imports: Sequence[str]):
        self._classes = {
            name.rpartition(".")[2]: name.replace(".", "/")
            for name in (*_DEFAULT_IMPORTS, *imports)
        }
        self._interface = _attach_to_jvm(class_path)
        self._thread = get_ident()

    def __getitem__(self, class_name: str) -> JavaObject:
        return self._object("FindClass", self._classes[class_name].encode())

    def array(self, class_name: str, items: Sequence[JavaObject]) -> JavaObject:
        array = self._object("NewObjectArray", len(items), self[class_name], None)
        for index, item in enumerate(items):
            self._checked("SetObjectArrayElement", None, array, index, item)
        return array

    def call(self, target: JavaObject, signature: str, args: Sequence[object]) -> Any:
        """Invoke an instance method, a `static` method, or a constructor written as `new(...)`."""
        normalized = signature.removeprefix("static ").replace("new(", "void <init>(")
        return_type, name, *param_types = re.findall(r"[^\s(),]+", normalized)
        descriptor = f"({''.join(map(self._descriptor, param_types))}){self._descriptor(return_type)}"
        static = "Static" if signature.startswith("static ") else ""
        java_class = (
            target
            if static or name == "<init>"
            else self._object("GetObjectClass", target)
        )
        method = c_void_p(
            self._checked(
                f"Get{static}MethodID",
                c_void_p,
                java_class,
                name.encode(),
                descriptor.encode(),
            )
        )
        values = [self._to_java(*pair) for pair in zip(param_types, args, strict=True)]
        packed = b"".join(
            bytes(getattr(value, "_as_parameter_", value)).ljust(8, b"\0")
            for value in values
        )
        if name == "<init>":
            return self._object("NewObjectA", target, method, packed)
        if return_type in _PRIMITIVES:
            return self._checked(
                f"Call{static}{return_type.title()}MethodA",
                _PRIMITIVES[return_type][1],
                target,
                method,
                packed,
            )
        result = self._object(f"Call{static}ObjectMethodA", target, method, packed)
        return result and self._to_python(return_type, result)

    def release(self, target: JavaObject) -> None:
        if get_ident() == self._thread:
            _call_jni(self._interface, "DeleteLocalRef", None, target)

    def _descriptor(self, java_type: str) -> str:
        if java_type.endswith("[]"):
            return (
                "[B"
                if java_type == "byte[]"
                else f"[{self._descriptor(java_type[:-2])}"
            )
        return (
            _PRIMITIVES[java_type][0]
            if java_type in _PRIMITIVES
            else f"L{self._classes[java_type]};"
        )

    def _to_java(self, java_type: str, value: Any) -> object:
        if java_type == "String":
            utf16_bytes = value.encode("utf-16")[2:]
            return self._object("NewString", utf16_bytes, len(utf16_bytes) // 2)
        if java_type == "byte[]":
            array = self._object("NewByteArray", len(value))
            self._checked(
                "SetByteArrayRegion", None, array, 0, len(value), bytes(value)
            )
            return array
        return _PRIMITIVES[java_type][1](value) if java_type in _PRIMITIVES else value

    def _to_python(self, java_type: str, value: JavaObject) -> object:
        if java_type == "String":
            utf16_buffer = ctypes.create_string_buffer(
                2 * self._checked("GetStringLength", c_int32, value)
            )
            self._checked(
                "GetStringRegion", None, value, 0, len(utf16_buffer) // 2, utf16_buffer
            )
            return ("".encode("utf-16") + utf16_buffer.raw).decode("utf-16", "replace")
        if java_type == "byte[]":
            buffer = ctypes.create_string_buffer(
                self._checked("GetArrayLength", c_int32, value)
            )
            self._checked("GetByteArrayRegion", None, value, 0, len(buffer), buffer)
            return buffer.raw
        return value

    def _object(self, function_name: str, *args: object) -> JavaObject | None:
        reference = self._checked(function_name, c_void_p, *args)
        return reference and JavaObject(self, reference)

    def _checked(
        self, function_name: str, return_type: type | None, *args: object
    ) -> Any:
        value = _call_jni(self._interface, function_name, return_type, *args)
        if reference := _call_jni(self._interface, "ExceptionOccurred", c_void_p):
            _call_jni(self._interface, "ExceptionClear", None)
            exception = JavaObject(self, reference)
            class_name = next(
                name
                for name in _EXCEPTION_MAP
                if self._checked("IsInstanceOf", c_bool, exception, self[name])
            )
            raise _EXCEPTION_MAP[class_name](exception("String toString()"))
        return value


def _call_jni(
    interface: c_void_p, function_name: str, return_type: type | None, *args: object
) -> Any:
    function_table = ctypes.cast(interface, ctypes.POINTER(ctypes.POINTER(c_void_p)))[0]
    return ctypes.CFUNCTYPE(return_type)(
        function_table[_JNI_FUNCTION_INDEXES[function_name]]
    )(interface, *args)


def _attach_to_jvm(class_path: Sequence[str]) -> c_void_p:
    """Return this thread's `JNIEnv` pointer, starting the JVM unless an earlier task already has."""
    libjvm = ctypes.CDLL(_find_jvm_library())
    jvm = c_void_p()
    jni_env = c_void_p()
    n_jvms = c_int32()
    libjvm.JNI_GetCreatedJavaVMs(byref(jvm), 1, byref(n_jvms))
    if n_jvms.value:
        error_code = _call_jni(
            jvm, "AttachCurrentThread", c_int32, byref(jni_env), None
        )
    else:
        jvm_flags = [*_JVM_OPTIONS, f"-Djava.class.path={os.pathsep.join(class_path)}"]
        # Each JavaVMOption is a string followed by an extraInfo pointer, which only hooks use.
        options = (ctypes.c_char_p * 2 * len(jvm_flags))(
            *((os.fsencode(flag), None) for flag in jvm_flags)
        )
        init_args = struct.pack(
            "iiP?0P", _JNI_VERSION, len(jvm_flags), ctypes.addressof(options), False
        )
        error_code = libjvm.JNI_CreateJavaVM(byref(jvm), byref(jni_env), init_args)
    if error_code:
        raise RuntimeError(
            f"Java could not be started in this task (error {error_code})."
        )
    return jni_env


def _find_jvm_library() -> str:
    java_home = Path(
        os.environ.get("JAVA_HOME")
        or Path(shutil.which("java") or "java").resolve().parent.parent
    )
    for relative_path in ("lib/server/libjvm.so", "lib/server/libjvm.dylib"):
        if (java_home / relative_path).exists():
            return str(java_home / relative_path)
    raise RuntimeError(
        "Set JAVA_HOME on the executors, so that tasks can reach stores other than mounted folders."
    )
